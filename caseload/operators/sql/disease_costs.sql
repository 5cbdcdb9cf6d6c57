SELECT disease, patient_count,
       count(cost) AS price_rows,
       avg(cost) AS avg_cost,
       avg(cost) * patient_count AS total_cost
FROM ({{disease_counts}})
LEFT JOIN ({{price_rows}}) USING (disease)
WHERE disease IS NOT NULL
GROUP BY disease, patient_count
