WITH matches AS (
    SELECT o.update_id, k.patient_id,
           ((o.patient_gender = k.patient_gender) IS TRUE)::INTEGER
           + ((o.disease_name = k.disease_name) IS TRUE)::INTEGER
           + ((o.subgroup_id = k.subgroup_id) IS TRUE)::INTEGER
           + ((o.region = k.region) IS TRUE)::INTEGER
           + ((o.income_level = k.income_level) IS TRUE)::INTEGER
           + ((o.smoking_status = k.smoking_status) IS TRUE)::INTEGER
           + ((o.bmi = k.bmi) IS TRUE)::INTEGER
           + ((o.comorbidity = k.comorbidity) IS TRUE)::INTEGER
           + ((o.country = k.country) IS TRUE)::INTEGER AS agreement
    FROM patient_updates o
    JOIN patient_updates k USING (patient_birth_date)
    WHERE o.patient_id IS NULL AND k.patient_id IS NOT NULL AND agreement >= 7
    QUALIFY agreement = max(agreement) OVER (PARTITION BY o.update_id)
)
SELECT update_id,
       CASE WHEN count(DISTINCT patient_id) = 1 THEN min(patient_id) END AS patient_id,
       max(agreement) AS agreement,
       count(DISTINCT patient_id) AS candidate_count
FROM (SELECT DISTINCT update_id FROM patient_updates WHERE patient_id IS NULL)
LEFT JOIN matches USING (update_id)
GROUP BY update_id
