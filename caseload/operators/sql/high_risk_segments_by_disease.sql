SELECT disease, region, income_level, gender,
       count(*) AS patient_count,
       count(*) FILTER (high_risk) AS high_risk_count,
       count(*) FILTER (high_risk) * 100 / count(*) AS high_risk_pct,
       avg(bmi) FILTER (high_risk) AS avg_bmi,
       avg(comorbidity) FILTER (high_risk) AS avg_comorbidity
FROM ({{enriched_patients}})
WHERE disease IS NOT NULL
GROUP BY ALL
HAVING bool_or(high_risk)
