SELECT disease_name AS disease, count(*) AS patient_count
FROM patients
GROUP BY ALL
