-- DuckDB measures edits in bytes, so each pair is first rewritten in a one-byte alphabet.
WITH spellings AS (
    SELECT column_name, written, count(*) AS patient_count
    FROM ({{typed_patients}}) UNPIVOT (written FOR column_name
        IN (gender, disease, subgroup_id, region, income_level, smoking_status, country))
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT 'listed', disease_name, 0 FROM disease_groups WHERE disease_name IS NOT NULL
), folded AS (
    SELECT *, nfc_normalize(replace(
        lower(regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), 'ß', 'ss')) AS plain
    FROM spellings
), merged AS (
    SELECT column_name, plain, sum(patient_count) AS patients,
           first(written ORDER BY patient_count DESC, length(written), written) AS usual
    FROM folded
    WHERE column_name <> 'listed'
    GROUP BY ALL
), pairs AS (
    SELECT typo.plain, larger.plain AS meant, larger.patients,
           array_to_string(list_sort(list_distinct(string_split(typo.plain || larger.plain, ''))), '')
               AS used,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes (code)) AS narrow
    FROM merged typo
    JOIN merged larger USING (column_name)
    WHERE column_name = 'disease' AND larger.patients >= 10 * typo.patients
      AND abs(length(typo.plain) - length(larger.plain)) <= 2
      AND typo.plain NOT IN (SELECT plain FROM folded WHERE column_name = 'listed')
), typos AS (
    FROM pairs
    WHERE levenshtein(translate(plain, used, narrow), translate(meant, used, narrow))
          <= least(2, length(plain) / 3)
), meanings AS (
    SELECT column_name, plain[1] AS plain, min(plain) AS meant
    FROM merged
    WHERE column_name IN ('gender', 'income_level', 'smoking_status')
      AND regexp_matches(plain, '^\pL.')
    GROUP BY 1, 2
    HAVING count(*) = 1
    UNION ALL
    SELECT 'disease', plain, first(meant ORDER BY patients DESC, meant)
    FROM typos
    WHERE meant NOT IN (SELECT plain FROM typos)
    GROUP BY plain
)
SELECT folded.column_name, written, usual AS corrected, patient_count
FROM folded
LEFT JOIN meanings USING (column_name, plain)
JOIN merged ON merged.column_name = folded.column_name
           AND merged.plain = coalesce(meant, folded.plain)
WHERE written <> usual
