-- All patients with everything that is derived from a single row, and their cohort membership.
SELECT *,
       {{high_risk_flag}} AS high_risk,
       CASE WHEN regexp_full_match(
                birth_date[1:4], '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*')
            THEN regexp_replace(birth_date[1:4], '\s', '', 'g')::DOUBLE END AS leading_year,
       coalesce(disease = (SELECT disease FROM ({{top_disease}})), false) AS in_cohort
FROM ({{with_age_group}})
