SELECT age_group,
       count(*) AS disease_count,
       count(*) * 100 / sum(count(*)) OVER () AS prevalence_percentage
FROM ({{enriched_patients}})
WHERE in_cohort
GROUP BY age_group
