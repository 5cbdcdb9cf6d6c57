SELECT DISTINCT *
FROM ({{typed_updates}})
WHERE patient_id IS NOT NULL AND recorded_at IS NOT NULL
