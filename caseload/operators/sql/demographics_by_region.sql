SELECT category AS region, patient_count, percentage
FROM ({{patient_demographics}})
WHERE dimension = 'region'
