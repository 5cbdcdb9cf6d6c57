WITH present AS ({{merge_patient_updates}})
SELECT disease, region, income_level, gender,
       count(*) AS high_risk_count,
       avg(bmi) AS avg_bmi,
       avg(comorbidity) AS avg_comorbidity
FROM present
WHERE {{high_risk_flag}}
  AND disease = (SELECT disease FROM present GROUP BY disease
                 ORDER BY count(*) DESC, disease NULLS LAST LIMIT 1)
GROUP BY ALL
