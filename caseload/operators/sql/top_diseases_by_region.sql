SELECT country, region,
       (row_number() OVER (place ORDER BY count(*) DESC, disease_name NULLS LAST))::INTEGER
           AS disease_rank,
       disease_name AS disease,
       count(*) AS patient_count,
       count(*) * 100 / sum(count(*)) OVER place AS percentage
FROM patients
GROUP BY country, region, disease_name
WINDOW place AS (PARTITION BY country, region)
QUALIFY disease_rank <= 10
