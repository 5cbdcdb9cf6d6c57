WITH line AS ({{fit_trend}}), errors AS (
    SELECT split, patient_count, patient_count - (SELECT intercept + slope * year FROM line) AS miss
    FROM ({{split_series}})
    WHERE isfinite(year) AND EXISTS (FROM line)
)
SELECT split,
       count(*) AS year_count,
       sqrt(avg(miss ^ 2)) AS rmse,
       avg(abs(miss)) AS mae,
       CASE WHEN min(patient_count) < max(patient_count)
            THEN 1 - sum(miss ^ 2) / (count(*) * var_pop(patient_count)) END AS r2
FROM errors
GROUP BY split
