SELECT disease_name AS disease, subgroup_id,
       count(*) AS n,
       count(*) FILTER (smoking_status = 'Yes') AS smokers
FROM patients
GROUP BY ALL
