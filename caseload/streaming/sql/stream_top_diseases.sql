SELECT (row_number() OVER (ORDER BY patient_count DESC, disease NULLS LAST))::INTEGER AS disease_rank,
       disease, patient_count
FROM ({{top_diseases}})
