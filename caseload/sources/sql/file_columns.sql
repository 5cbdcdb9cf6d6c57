-- How often and where each file's header names each patient column.
WITH required AS (
    SELECT file_id,
           unnest(['patient_birth_date', 'patient_gender', 'disease_name', 'subgroup_id', 'region',
                   'income_level', 'smoking_status', 'bmi', 'comorbidity', 'country']) AS name,
           unnest(['birthdate', 'gender', 'disease', 'subgroupid', 'region',
                   'incomelevel', 'smokingstatus', 'bmi', 'comorbidity', 'country']) AS short_name
    FROM patient_files
), named AS (
    SELECT file_id, lower(unnest(fields)) AS written, generate_subscripts(fields, 1) AS place
    FROM ({{file_lines}})
    WHERE is_header
)
SELECT r.file_id, name, count(place) AS times, min(place) AS place
FROM required r
LEFT JOIN named n ON n.file_id = r.file_id AND written IN (name, short_name)
GROUP BY ALL
