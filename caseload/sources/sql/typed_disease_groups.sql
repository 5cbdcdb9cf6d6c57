SELECT disease_name AS disease,
       subgroup_id,
       CASE WHEN regexp_full_match(
                weight, '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*')
            THEN try_cast(regexp_replace(weight, '\s', '', 'g') AS DOUBLE) END AS weight,
       cause_description,
       risk_factor
FROM disease_groups
