WITH verdicts AS (
    SELECT file_id,
           bool_and(times = 1) AS accepted,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (times <> 1), '') AS bad_columns
    FROM ({{file_columns}})
    GROUP BY file_id
), shapes AS (
    SELECT file_id, is_header,
           len(fields) - max(len(fields)) FILTER (is_header) OVER (PARTITION BY file_id) AS surplus
    FROM ({{file_lines}})
)
SELECT file_id, file_name, accepted, bad_columns,
       count(*) FILTER (NOT is_header) AS data_lines,
       count(*) FILTER (surplus < 0) AS short_lines,
       count(*) FILTER (surplus > 0) AS long_lines
FROM patient_files
JOIN verdicts USING (file_id)
LEFT JOIN shapes USING (file_id)
GROUP BY ALL
