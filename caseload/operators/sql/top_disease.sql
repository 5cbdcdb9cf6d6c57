SELECT disease_name AS disease, count(disease_name) AS total_patients
FROM patients
GROUP BY disease_name
ORDER BY count(*) DESC, disease NULLS LAST
LIMIT 1
