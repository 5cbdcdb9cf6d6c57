WITH counting AS ({{current_files}})
SELECT disease, subgroup_id, smoking_status,
       count(*) AS patient_count,
       count(*) FILTER ({{high_risk_flag}}) AS high_risk_count
FROM ({{load_patient_files}})
JOIN counting USING (file_id)
GROUP BY ALL
