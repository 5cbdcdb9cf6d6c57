WITH audited AS (
    SELECT disease,
           count(*) AS cause_rows,
           count(*) - count(DISTINCT [subgroup_id]) AS repeated_keys,
           count(*) - count(*) FILTER (weight BETWEEN 0 AND 1) AS bad_weights,
           sum(weight) FILTER (weight BETWEEN 0 AND 1) AS weight_total,
           count(*) FILTER (n IS NULL) AS unused_causes
    FROM ({{typed_disease_groups}})
    LEFT JOIN ({{cause_counts}}) USING (disease, subgroup_id)
    GROUP BY disease
)
SELECT disease,
       coalesce(patient_count, 0) AS patient_count,
       coalesce(cause_rows, 0) AS cause_rows,
       coalesce(repeated_keys, 0) AS repeated_keys,
       coalesce(bad_weights, 0) AS bad_weights,
       weight_total,
       coalesce(unused_causes, 0) AS unused_causes
FROM audited
FULL JOIN ({{disease_counts}}) USING (disease)
WHERE disease IS NOT NULL
