SELECT *,
       CASE WHEN regexp_full_match(split_part(birth_date, '-', 1), '\s*\+?\d+\s*')
            THEN 2025 - try_cast(regexp_extract(birth_date, '\d+') AS INTEGER) END AS age
FROM ({{typed_patients}})
