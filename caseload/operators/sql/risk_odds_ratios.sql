WITH exposures AS (
    SELECT disease, age_group,
           unnest(['smoking', 'obesity', 'comorbidity']) AS exposure,
           unnest([smoking_status = 'Yes', bmi > 30 OR isnan(bmi), comorbidity >= 1]) AS exposed
    FROM ({{with_age_group}})
    WHERE disease IS NOT NULL
), cases AS (
    SELECT disease, age_group, exposure,
           count(*) FILTER (exposed) AS a,
           count(*) FILTER (NOT exposed) AS b
    FROM exposures
    GROUP BY ALL
), strata AS (
    SELECT *, sum(a) OVER band - a AS c, sum(b) OVER band - b AS d, sum(a + b) OVER band AS n
    FROM cases
    WINDOW band AS (PARTITION BY exposure, age_group)
), totals AS (
    SELECT disease, exposure,
           sum(a)::BIGINT AS exposed_cases,
           sum(b)::BIGINT AS unexposed_cases,
           (sum(sum(a)) OVER (PARTITION BY exposure) - sum(a))::BIGINT AS exposed_controls,
           (sum(sum(b)) OVER (PARTITION BY exposure) - sum(b))::BIGINT AS unexposed_controls,
           sum(a * d / n) FILTER (n > 0) / nullif(sum(b * c / n) FILTER (n > 0), 0) AS adjusted
    FROM strata
    GROUP BY disease, exposure
)
SELECT * EXCLUDE (adjusted),
       exposed_cases * unexposed_controls / nullif(unexposed_cases * exposed_controls, 0)
           AS odds_ratio,
       adjusted AS adjusted_odds_ratio
FROM totals
