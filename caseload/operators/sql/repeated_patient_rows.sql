SELECT disease_name AS disease,
       sum(copies)::BIGINT AS patient_count,
       count(*) AS distinct_rows,
       max(copies) AS max_copies,
       (sum(copies) - count(*)) * 100 / sum(copies) AS repeat_pct
FROM (SELECT *, count(*) AS copies FROM patients GROUP BY ALL)
GROUP BY disease_name
