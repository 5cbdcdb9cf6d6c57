SELECT {{patient_columns}}
FROM patients
