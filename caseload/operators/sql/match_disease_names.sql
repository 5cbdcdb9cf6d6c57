-- DuckDB measures edits in bytes, so each pair is first rewritten in a one-byte alphabet.
WITH listed AS (
    SELECT DISTINCT disease_name AS suggestion, lower(trim(disease_name, ' ')) AS known
    FROM disease_groups
    WHERE disease_name IS NOT NULL
), unlisted AS (
    SELECT *, lower(trim(disease, ' ')) AS written
    FROM ({{disease_counts}})
    WHERE disease IS NOT NULL AND disease NOT IN (SELECT suggestion FROM listed)
), pairs AS (
    SELECT disease, suggestion, written, known,
           array_to_string(list_sort(list_distinct(string_split(written || known, ''))), '') AS used,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) codes (code)) AS narrow
    FROM unlisted
    JOIN listed ON abs(length(written) - length(known)) <= 2
), nearest AS (
    SELECT disease, suggestion,
           levenshtein(translate(written, used, narrow), translate(known, used, narrow))::INTEGER
               AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY disease ORDER BY distance, suggestion) = 1
)
SELECT disease, patient_count, suggestion, distance
FROM unlisted
LEFT JOIN nearest USING (disease)
