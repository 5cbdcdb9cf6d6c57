SELECT gender, age, count(*) AS "count"
FROM ({{enriched_patients}})
WHERE in_cohort
GROUP BY ALL
