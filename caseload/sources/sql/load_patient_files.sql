SELECT file_id, line_no, {{patient_columns}}
FROM ({{delivered_rows}})
