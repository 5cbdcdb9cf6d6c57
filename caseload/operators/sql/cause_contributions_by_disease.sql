SELECT disease, subgroup_id, cause_description, risk_factor,
       weight * 100 AS estimated_contribution_pct,
       n * 100 / patient_count AS actual_contribution_pct,
       smokers * 100 / patient_count AS smoker_contribution_pct
FROM ({{typed_disease_groups}})
JOIN ({{disease_counts}}) USING (disease)
LEFT JOIN ({{cause_counts}}) USING (disease, subgroup_id)
