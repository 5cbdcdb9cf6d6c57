WITH usable AS ({{usable_updates}}), month_ends AS (
    SELECT month_start, disease, removal
    FROM (SELECT DISTINCT date_trunc('month', recorded_at)::DATE AS month_start FROM usable)
    JOIN usable ON recorded_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, patient_id ORDER BY recorded_at DESC, update_id DESC) = 1
)
SELECT month_start,
       (row_number() OVER (
           PARTITION BY month_start ORDER BY count(*) DESC, disease NULLS LAST))::INTEGER
           AS disease_rank,
       disease,
       count(*) AS patient_count
FROM month_ends
WHERE NOT removal
GROUP BY month_start, disease
QUALIFY disease_rank <= 10
