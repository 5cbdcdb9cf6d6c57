WITH cells AS (
    SELECT column_name, value, count(*) AS n
    FROM patients UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), names AS (
    SELECT unnest(['patient_birth_date', 'patient_gender', 'disease_name', 'subgroup_id', 'region',
                   'income_level', 'smoking_status', 'bmi', 'comorbidity', 'country']) AS column_name
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names
LEFT JOIN cells USING (column_name)
GROUP BY column_name
