WITH series AS (
    SELECT disease, country, leading_year AS year, count(*) AS patient_count
    FROM ({{enriched_patients}})
    WHERE disease IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT disease, country,
           count(*) AS training_years,
           {{ridge_slope}} AS slope,
           avg(year) AS mean_year,
           avg(patient_count) AS mean_count
    FROM series
    WHERE {{training_year_flag}}
    GROUP BY disease, country
)
SELECT disease, country, year::INTEGER AS year, training_years,
       mean_count + slope * (year - mean_year) AS prediction
FROM (SELECT *, unnest(generate_series(2026, 2030)) AS year FROM lines)
