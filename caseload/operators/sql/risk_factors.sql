SELECT DISTINCT disease_name AS disease, subgroup_id, lower(trim(item, ' ')) AS factor
FROM (SELECT *, unnest(string_split(risk_factor, ',')) AS item FROM disease_groups)
WHERE disease_name IS NOT NULL AND trim(item, ' ') <> ''
