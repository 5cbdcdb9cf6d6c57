WITH stacked AS (
    SELECT unnest(['country', 'region', 'income_level', 'gender']) AS dimension,
           unnest([country, region, income_level, gender]) AS category
    FROM ({{cohort}})
)
SELECT dimension, category,
       count(*) AS patient_count,
       count(*) * 100 / ({{cohort_size}}) AS percentage
FROM stacked
GROUP BY dimension, category
