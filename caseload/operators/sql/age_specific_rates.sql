WITH groups AS (
    SELECT age_group, gender, count(*) AS n, count(*) FILTER (in_cohort) AS cohort_count
    FROM ({{enriched_patients}})
    GROUP BY ALL
), limits AS (
    SELECT *,
           1.96::DOUBLE AS z,
           cohort_count / n AS p,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM groups
)
SELECT age_group, gender, n AS patient_count, cohort_count,
       cohort_count * 100 / n AS rate_pct,
       CASE WHEN cohort_count = 0 THEN 0 ELSE 100 * (centre - reach) END AS low_pct,
       100 * (centre + reach) AS high_pct
FROM limits
