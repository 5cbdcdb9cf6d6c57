SELECT *,
       CASE WHEN age < 20 THEN '0-19' WHEN age < 40 THEN '20-39' WHEN age < 60 THEN '40-59'
            WHEN age < 80 THEN '60-79' WHEN age >= 80 THEN '80+' END AS age_group
FROM ({{with_age}})
