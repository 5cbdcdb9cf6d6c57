SELECT disease, 2025 - age AS year, count(*) AS patient_count
FROM ({{with_age}})
WHERE disease IS NOT NULL AND age BETWEEN 0 AND 120
GROUP BY ALL
