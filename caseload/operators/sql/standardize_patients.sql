WITH corrections AS ({{spelling_corrections}})
SELECT birth_date,
       coalesce(g.corrected, gender) AS gender,
       coalesce(d.corrected, disease) AS disease,
       coalesce(u.corrected, subgroup_id) AS subgroup_id,
       coalesce(r.corrected, region) AS region,
       coalesce(i.corrected, income_level) AS income_level,
       coalesce(s.corrected, smoking_status) AS smoking_status,
       bmi,
       comorbidity,
       coalesce(c.corrected, country) AS country
FROM ({{typed_patients}})
LEFT JOIN corrections g ON g.column_name = 'gender' AND g.written = gender
LEFT JOIN corrections d ON d.column_name = 'disease' AND d.written = disease
LEFT JOIN corrections u ON u.column_name = 'subgroup_id' AND u.written = subgroup_id
LEFT JOIN corrections r ON r.column_name = 'region' AND r.written = region
LEFT JOIN corrections i ON i.column_name = 'income_level' AND i.written = income_level
LEFT JOIN corrections s ON s.column_name = 'smoking_status' AND s.written = smoking_status
LEFT JOIN corrections c ON c.column_name = 'country' AND c.written = country
