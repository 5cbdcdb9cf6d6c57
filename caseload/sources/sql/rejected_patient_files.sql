SELECT file_id, f.file_name, delivered_at, bad_columns
FROM ({{check_patient_files}})
JOIN patient_files f USING (file_id)
WHERE NOT accepted
