WITH counts AS ({{plausible_year_counts}}), years AS (
    SELECT disease, unnest(generate_series(min(year), max(year)))::INTEGER AS year
    FROM counts
    GROUP BY disease
), filled AS (
    SELECT disease, year, coalesce(patient_count, 0) AS patient_count
    FROM years
    LEFT JOIN counts USING (disease, year)
)
SELECT *,
       (sum(patient_count) OVER by_year)::BIGINT AS running_count,
       avg(patient_count) OVER (by_year ROWS 4 PRECEDING) AS moving_avg
FROM filled
WINDOW by_year AS (PARTITION BY disease ORDER BY year)
