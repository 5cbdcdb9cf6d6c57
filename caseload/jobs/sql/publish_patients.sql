SELECT disease,
       count(*) AS patient_count,
       count(age) AS age_count,
       count(bmi) AS bmi_count,
       count(*) FILTER (high_risk) AS high_risk_count
FROM ({{enriched_patients}})
GROUP BY disease
