WITH counts AS ({{plausible_year_counts}}), lines AS (
    SELECT disease, cut_year,
           count(*) AS training_years,
           {{ridge_slope}} AS slope,
           avg(year) AS mean_year,
           avg(patient_count) AS mean_count,
           arg_max(patient_count, year) AS last_count
    FROM (SELECT *, unnest([1980, 1990, 2000, 2010, 2020]) AS cut_year FROM counts)
    WHERE year <= cut_year
    GROUP BY disease, cut_year
    HAVING count(*) >= 2
)
SELECT disease, cut_year, training_years,
       avg(abs(coalesce(patient_count, 0) - mean_count - slope * (year - mean_year))) AS trend_mae,
       avg(abs(coalesce(patient_count, 0) - last_count)) AS naive_mae
FROM (SELECT *, cut_year + unnest([1, 2, 3, 4, 5]) AS year FROM lines)
LEFT JOIN counts USING (disease, year)
GROUP BY ALL
