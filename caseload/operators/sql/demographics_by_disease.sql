WITH stacked AS (
    SELECT disease,
           unnest(['country', 'region', 'income_level', 'gender', 'age_group']) AS dimension,
           unnest([country, region, income_level, gender, age_group]) AS category
    FROM ({{with_age_group}})
)
SELECT disease, dimension, category,
       count(*) AS patient_count,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY disease, dimension) AS percentage,
       sum(count(*)) OVER (PARTITION BY dimension, category) * 100 / (SELECT count(*) FROM patients)
           AS overall_percentage
FROM stacked
GROUP BY disease, dimension, category
QUALIFY disease IS NOT NULL
