WITH counting AS (
    FROM ({{usable_updates}})
    QUALIFY update_id = max(update_id) OVER (PARTITION BY patient_id, recorded_at)
), compared AS (
    SELECT *,
           lead(recorded_at) OVER timeline AS next_at,
           removal IS DISTINCT FROM lag(removal) OVER timeline
               OR disease IS DISTINCT FROM lag(disease) OVER timeline
               OR high_risk <> lag(high_risk) OVER timeline AS starts
    FROM counting
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY recorded_at)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY patient_id ORDER BY recorded_at) AS period
    FROM compared
)
SELECT patient_id,
       min(recorded_at) AS valid_from,
       last(next_at ORDER BY recorded_at) AS valid_to,
       disease, high_risk,
       count(*) AS update_count
FROM numbered
WHERE NOT removal
GROUP BY patient_id, period, disease, high_risk
