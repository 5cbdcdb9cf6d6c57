SELECT category AS country, patient_count, percentage
FROM ({{patient_demographics}})
WHERE dimension = 'country'
