WITH RECURSIVE judged AS (
    SELECT *, NOT (count(*) OVER alike >= 5 AND count(DISTINCT disease) OVER alike >= 2) AS pooled
    FROM ({{with_age}})
    WHERE age BETWEEN 0 AND 120
    WINDOW alike AS (PARTITION BY country, region, gender)
), masked AS (
    SELECT * REPLACE (if(pooled, NULL, country) AS country, if(pooled, NULL, region) AS region,
                      if(pooled, NULL, gender) AS gender)
    FROM judged
), grouped AS (
    SELECT *, dense_rank() OVER (ORDER BY pooled, country, region, gender) AS group_no FROM masked
), shortest AS (
    -- Where the shortest safe range after each age ends.
    SELECT group_no, after_age, min(age) AS end_age
    FROM (
        SELECT group_no, after_age, age
        FROM (SELECT group_no, age AS after_age FROM grouped UNION SELECT group_no, -1 FROM grouped)
        JOIN grouped USING (group_no)
        WHERE age > after_age
        WINDOW so_far AS (PARTITION BY group_no, after_age ORDER BY age)
        QUALIFY count(*) OVER so_far >= 5 AND count(DISTINCT disease) OVER so_far >= 2
    )
    GROUP BY ALL
), ranges AS (
    FROM shortest WHERE after_age = -1
    UNION ALL
    SELECT s.* FROM ranges r JOIN shortest s ON s.group_no = r.group_no AND s.after_age = r.end_age
)
SELECT pooled, country, region, gender,
       min(age) OVER same_range AS age_from, max(age) OVER same_range AS age_to,
       disease, subgroup_id, smoking_status, bmi, comorbidity
FROM grouped g
ASOF JOIN ranges r ON g.group_no = r.group_no AND g.age > r.after_age
WINDOW same_range AS (PARTITION BY g.group_no, after_age)
