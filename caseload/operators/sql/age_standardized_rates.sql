WITH bands AS (
    SELECT country,
           count(*) AS n,
           count(*) FILTER (in_cohort) AS cases,
           sum(count(*)) OVER (PARTITION BY age_group) AS weight
    FROM ({{enriched_patients}})
    WHERE age IS NOT NULL
    GROUP BY country, age_group
)
SELECT country,
       sum(n)::BIGINT AS patient_count,
       sum(cases)::BIGINT AS cohort_count,
       sum(cases) * 100 / sum(n) AS crude_pct,
       sum(weight * cases * 100 / n) / sum(weight) AS standardized_pct
FROM bands
GROUP BY country
