WITH observed AS (
    SELECT disease,
           (coalesce(valid_to, (SELECT max(recorded_at) FROM ({{usable_updates}})))::DATE
               - valid_from::DATE)::INTEGER AS days,
           coalesce(lead(high_risk) OVER timeline AND lead(valid_from) OVER timeline = valid_to
                    AND lead(disease) OVER timeline IS NOT DISTINCT FROM disease, false) AS onset
    FROM ({{patient_history}})
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY valid_from)
    QUALIFY NOT high_risk
), endings AS (
    SELECT disease, days,
           (sum(count(*)) OVER (PARTITION BY disease ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (onset) AS onsets,
           count(*) FILTER (NOT onset) AS censored
    FROM observed
    GROUP BY disease, days
)
SELECT *, 100 * product(1 - onsets / at_risk) OVER (PARTITION BY disease ORDER BY days) AS free_pct
FROM endings
