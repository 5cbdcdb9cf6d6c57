SELECT patient_id, update_id, recorded_at, birth_date, gender, disease, subgroup_id, region,
       income_level, smoking_status, bmi, comorbidity, country
FROM ({{usable_updates}})
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY recorded_at DESC, update_id DESC) = 1
    AND NOT removal
