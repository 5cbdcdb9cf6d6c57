WITH named AS (
    SELECT *, bmi > 30 OR isnan(bmi) AS obese FROM ({{with_age_group}}) WHERE disease IS NOT NULL
), counts AS (
    SELECT disease, age_group, gender, income_level, smoking_status, country, obese, count(*) AS n
    FROM named
    GROUP BY disease, CUBE (age_group, gender, income_level, smoking_status, country, obese)
    HAVING bit_count(grouping(age_group, gender, income_level, smoking_status, country, obese))
         + list_count([age_group, gender, income_level, smoking_status, country, obese::TEXT]) = 6
), rules AS (
    SELECT *,
           sum(n) OVER (PARTITION BY age_group, gender, income_level, smoking_status, country, obese)
               AS matching,
           (SELECT count(*) FROM named) AS everyone
    FROM counts
)
SELECT disease, age_group, gender, income_level, smoking_status, country, obese,
       matching::BIGINT AS pattern_count,
       n AS patient_count,
       n / matching AS confidence,
       (n / matching) / (d.patient_count / everyone) AS lift
FROM rules
JOIN ({{disease_counts}}) d USING (disease)
WHERE n >= 5 AND n * 1000 >= everyone AND n * everyone > matching * d.patient_count
