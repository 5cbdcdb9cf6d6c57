SELECT * EXCLUDE (age),
       count(*) OVER peers AS peer_count,
       count(*) OVER (peers ORDER BY bmi) * 100 / count(*) OVER peers AS bmi_percentile
FROM ({{with_age_group}})
WHERE isfinite(bmi)
WINDOW peers AS (PARTITION BY gender, age_group)
QUALIFY {{high_risk_flag}}
