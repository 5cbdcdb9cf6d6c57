SELECT coalesce(sum(patient_count), 0)::BIGINT AS current_count
FROM ({{birth_year_counts}})
