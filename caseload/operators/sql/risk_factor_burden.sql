SELECT factor,
       count(*) AS cause_count,
       count(DISTINCT disease) AS disease_count,
       coalesce(sum(n), 0)::BIGINT AS patient_count,
       coalesce(sum(smokers), 0)::BIGINT AS smoker_count
FROM ({{risk_factors}})
LEFT JOIN ({{cause_counts}}) USING (disease, subgroup_id)
WHERE subgroup_id IS NOT NULL
GROUP BY factor
