SELECT category AS income_level, patient_count, percentage
FROM ({{patient_demographics}})
WHERE dimension = 'income_level'
