WITH leaders AS (
    SELECT country, disease_name AS disease, count(*) AS total_patients
    FROM patients
    GROUP BY country, disease_name
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, disease NULLS LAST) = 1
), counts AS (
    SELECT country, disease_name, subgroup_id, count(*) AS n FROM patients GROUP BY ALL
)
SELECT l.country, disease, total_patients, g.subgroup_id,
       weight * 100 AS estimated_contribution_pct,
       n * 100 / total_patients AS actual_contribution_pct
FROM leaders l
JOIN ({{typed_disease_groups}}) g USING (disease)
LEFT JOIN counts c
    ON c.country IS NOT DISTINCT FROM l.country
   AND c.disease_name = l.disease
   AND c.subgroup_id = g.subgroup_id
