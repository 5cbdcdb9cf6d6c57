SELECT subgroup_id, cause_description,
       weight * 100 AS estimated_contribution_pct,
       n * 100 / ({{cohort_size}}) AS actual_contribution_pct
FROM ({{cohort_causes}})
LEFT JOIN (SELECT subgroup_id, count(*) AS n FROM ({{cohort}}) GROUP BY ALL) USING (subgroup_id)
