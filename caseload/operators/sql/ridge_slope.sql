-- The aggregate slope of patient_count on year, with a ridge penalty of 0.01.
CASE WHEN min(patient_count) = max(patient_count) THEN 0
     ELSE covar_pop(year, patient_count) / var_pop(year) / (1 + 0.01 / stddev_pop(patient_count))
END
