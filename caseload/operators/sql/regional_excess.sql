WITH named AS (
    SELECT disease, (country, region) AS place, (age_group, gender) AS stratum, country, region
    FROM ({{with_age_group}})
    WHERE disease IS NOT NULL
), shares AS (
    SELECT disease, stratum, count(*) / sum(count(*)) OVER (PARTITION BY stratum) AS share
    FROM named
    GROUP BY disease, stratum
), expectations AS (
    SELECT disease, place, sum(residents * share) AS expected
    FROM (SELECT place, stratum, count(*) AS residents FROM named GROUP BY ALL)
    JOIN shares USING (stratum)
    GROUP BY ALL
)
SELECT disease, country, region, observed, expected, observed / expected AS excess_ratio
FROM (SELECT disease, place, country, region, count(*) AS observed FROM named GROUP BY ALL)
JOIN expectations USING (disease, place)
