WITH weights AS (
    SELECT disease, subgroup_id, max(weight) AS weight
    FROM ({{typed_disease_groups}})
    WHERE disease IS NOT NULL AND subgroup_id IS NOT NULL AND weight > 0 AND weight <= 1
    GROUP BY ALL
), causes AS (
    SELECT disease,
           coalesce(n, 0) AS observed,
           sum(n) OVER same_disease * weight / sum(weight) OVER same_disease AS expected
    FROM weights
    LEFT JOIN ({{cause_counts}}) USING (disease, subgroup_id)
    WINDOW same_disease AS (PARTITION BY disease)
)
SELECT disease,
       count(*) AS cause_count,
       sum(observed)::BIGINT AS matched_patients,
       sum((observed - expected) ^ 2 / expected) AS chi_square,
       min(expected) AS min_expected
FROM causes
GROUP BY disease
HAVING count(*) >= 2 AND sum(observed) > 0
