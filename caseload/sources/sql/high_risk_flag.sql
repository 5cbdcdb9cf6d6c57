-- The high-risk criteria over typed patient columns.
coalesce((bmi > 30 OR isnan(bmi)) AND smoking_status = 'Yes' AND comorbidity >= 1, false)
