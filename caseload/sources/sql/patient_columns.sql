-- The typed patient columns, selected from columns as delivered.
patient_birth_date AS birth_date,
patient_gender AS gender,
disease_name AS disease,
subgroup_id,
region,
income_level,
smoking_status,
CASE WHEN regexp_full_match(bmi, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
     THEN try_cast(regexp_replace(bmi, '\s', '', 'g') AS DOUBLE) END AS bmi,
CASE WHEN regexp_full_match(comorbidity, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
     THEN try_cast(regexp_replace(comorbidity, '^\s*([+-]?)(\d*)[.\d\s]*$', '\10\2') AS INTEGER)
     END AS comorbidity,
country
