-- The non-blank lines of the delivered files, split into fields.
WITH texts AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM patient_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM texts
)
SELECT file_id,
       line_no,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       [CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
             ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM lines
WHERE trim(line, ' ') <> ''
