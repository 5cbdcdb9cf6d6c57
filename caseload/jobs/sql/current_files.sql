SELECT file_id
FROM patient_files
WHERE file_id IN (SELECT file_id FROM ({{check_patient_files}}) WHERE accepted)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
