SELECT (SELECT disease FROM ({{top_disease}})) AS disease,
       ({{cohort_size}}) AS total_patients,
       subgroup_id, estimated_contribution_pct, actual_contribution_pct
FROM ({{cause_contributions}})
