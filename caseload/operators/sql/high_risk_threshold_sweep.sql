WITH members AS ({{cohort}}), criteria AS (
    SELECT *, unnest([true, false]) AS smokers_only
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS min_comorbidity
          FROM (SELECT unnest([25, 30, 35, 40]) AS bmi_above))
), counted AS (
    SELECT *, (SELECT count(*)
               FROM members
               WHERE (bmi > bmi_above OR isnan(bmi))
                 AND comorbidity >= min_comorbidity
                 AND (NOT smokers_only OR smoking_status = 'Yes')) AS patient_count
    FROM criteria
)
SELECT *, patient_count * 100 / nullif((SELECT count(*) FROM members), 0) AS percentage
FROM counted
