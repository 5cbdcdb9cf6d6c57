SELECT {{ridge_slope}} AS slope, avg(patient_count) - slope * avg(year) AS intercept
FROM ({{split_series}})
WHERE split = 'train'
HAVING count(*) > 0
