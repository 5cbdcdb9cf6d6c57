SELECT recorded_at::DATE AS recorded_day, disease,
       count(DISTINCT update_id) AS new_cases,
       count(DISTINCT update_id) FILTER (high_risk) AS high_risk_cases
FROM ({{typed_updates}})
WHERE update_kind = 'add' AND received_at <= recorded_at + INTERVAL 168 HOURS
GROUP BY ALL
