SELECT *, CASE WHEN {{training_year_flag}} THEN 'train' ELSE 'test' END AS split
FROM ({{birth_year_counts}})
