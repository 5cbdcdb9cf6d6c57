WITH usable AS ({{usable_updates}}), states AS (
    SELECT month_start, months_on, patient_id, disease
    FROM (SELECT DISTINCT date_trunc('month', recorded_at)::DATE AS month_start FROM usable)
    CROSS JOIN (VALUES (0), (1)) moments (months_on)
    JOIN usable ON recorded_at < month_start + to_months(months_on)
    QUALIFY NOT removal AND row_number() OVER (
        PARTITION BY month_start, months_on, patient_id ORDER BY recorded_at DESC, update_id DESC) = 1
), compared AS (
    SELECT own.month_start, own.disease, own.months_on = 1 AS closing,
           other.patient_id IS NULL AS otherwise_absent,
           other.patient_id IS NOT NULL AND other.disease IS DISTINCT FROM own.disease AS moved
    FROM states own
    LEFT JOIN states other ON other.month_start = own.month_start
        AND other.patient_id = own.patient_id AND other.months_on <> own.months_on
)
SELECT month_start, disease,
       count(*) FILTER (NOT closing) AS opening_count,
       count(*) FILTER (closing AND otherwise_absent) AS entered,
       count(*) FILTER (closing AND moved) AS moved_in,
       count(*) FILTER (NOT closing AND moved) AS moved_out,
       count(*) FILTER (NOT closing AND otherwise_absent) AS removed,
       count(*) FILTER (closing) AS closing_count
FROM compared
GROUP BY month_start, disease
