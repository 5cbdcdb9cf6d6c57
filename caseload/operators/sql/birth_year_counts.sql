SELECT leading_year AS year, count(*) AS patient_count
FROM ({{enriched_patients}})
WHERE in_cohort AND leading_year IS NOT NULL
GROUP BY ALL
