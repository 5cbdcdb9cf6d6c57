SELECT region, income_level, gender,
       count(*) AS high_risk_count,
       avg(bmi) AS avg_bmi,
       avg(comorbidity) AS avg_comorbidity
FROM ({{enriched_patients}})
WHERE in_cohort AND high_risk
GROUP BY ALL
