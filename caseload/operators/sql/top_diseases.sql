SELECT disease_name AS disease, count(*) AS patient_count
FROM patients
GROUP BY disease_name
ORDER BY patient_count DESC, disease NULLS LAST
LIMIT 10
