SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(country) = 0 THEN 'country' END,
           CASE WHEN grouping(region) = 0 THEN 'region' END,
           CASE WHEN grouping(income_level) = 0 THEN 'income_level' END,
           CASE WHEN grouping(gender) = 0 THEN 'gender' END,
           CASE WHEN grouping(age_group) = 0 THEN 'age_group' END), ''), 'total') AS grouped_by,
       country, region, income_level, gender, age_group,
       count(*) AS patient_count,
       count(*) * 100 / ({{cohort_size}}) AS percentage
FROM ({{enriched_patients}})
WHERE in_cohort
GROUP BY ROLLUP (country, region), CUBE (income_level, gender, age_group)
HAVING count(*) > 0
