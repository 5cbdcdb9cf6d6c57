SELECT disease, subgroup_id,
       CASE WHEN disease IS NULL THEN 'no_disease'
            WHEN NOT EXISTS (FROM disease_groups WHERE disease_name = disease) THEN 'unknown_disease'
            WHEN subgroup_id IS NULL THEN 'no_subgroup'
            ELSE 'unknown_subgroup' END AS reason,
       n AS patient_count,
       percentage
FROM (SELECT *, n * 100 / sum(n) OVER (PARTITION BY disease) AS percentage FROM ({{cause_counts}}))
ANTI JOIN ({{typed_disease_groups}}) USING (disease, subgroup_id)
