SELECT category AS gender, patient_count, percentage
FROM ({{patient_demographics}})
WHERE dimension = 'gender'
