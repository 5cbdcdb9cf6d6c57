SELECT file_id, accepted,
       count(line_no) AS stored_rows,
       count(*) FILTER ({{high_risk_flag}}) AS high_risk_rows
FROM ({{check_patient_files}})
LEFT JOIN ({{load_patient_files}}) USING (file_id)
GROUP BY ALL
