WITH accepted AS (
    SELECT file_id, map(list(name), list(place)) AS places
    FROM ({{file_columns}})
    GROUP BY file_id
    HAVING bool_and(times = 1)
), delivered AS (
    SELECT file_id, line_no,
           nullif(fields[places['patient_birth_date']], '') AS patient_birth_date,
           nullif(fields[places['patient_gender']], '') AS patient_gender,
           nullif(fields[places['disease_name']], '') AS disease_name,
           nullif(fields[places['subgroup_id']], '') AS subgroup_id,
           nullif(fields[places['region']], '') AS region,
           nullif(fields[places['income_level']], '') AS income_level,
           nullif(fields[places['smoking_status']], '') AS smoking_status,
           nullif(fields[places['bmi']], '') AS bmi,
           nullif(fields[places['comorbidity']], '') AS comorbidity,
           nullif(fields[places['country']], '') AS country
    FROM ({{file_lines}})
    JOIN accepted USING (file_id)
    WHERE NOT is_header
)
SELECT * FROM delivered
