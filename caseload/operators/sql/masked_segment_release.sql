WITH segments AS (
    SELECT region, income_level, gender, high_risk_count AS n FROM ({{high_risk_segments}})
), by_income AS (
    SELECT region, income_level, sum(n) AS n FROM segments WHERE n < 5 GROUP BY ALL
), by_region AS (
    SELECT region, sum(n) AS n FROM by_income WHERE n < 5 GROUP BY ALL
), pools AS (
    SELECT 0 AS masked, * FROM segments
    UNION ALL BY NAME SELECT 1 AS masked, * FROM by_income
    UNION ALL BY NAME SELECT 2 AS masked, * FROM by_region
    UNION ALL BY NAME SELECT 3 AS masked, sum(n) AS n FROM by_region WHERE by_region.n < 5
)
SELECT masked, region, income_level, gender, n::BIGINT AS high_risk_count
FROM pools
WHERE n >= 5
