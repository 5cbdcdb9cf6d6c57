SELECT disease,
       (row_number() OVER (ORDER BY count(*) DESC, disease NULLS LAST))::INTEGER AS disease_rank,
       count(*) AS patient_count,
       count(*) * 100 / sum(count(*)) OVER () AS percentage,
       count(DISTINCT country) AS country_count,
       median(age::DOUBLE) FILTER (age BETWEEN 0 AND 120) AS median_age,
       avg(bmi) FILTER (isfinite(bmi)) AS avg_bmi,
       count(*) FILTER (smoking_status = 'Yes') * 100 / count(*) AS smoker_pct,
       count(*) FILTER (high_risk) AS high_risk_count
FROM ({{enriched_patients}})
GROUP BY disease
