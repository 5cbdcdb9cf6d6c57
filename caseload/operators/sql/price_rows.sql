SELECT disease, cost, group_ids
FROM (SELECT DISTINCT disease_name AS disease, subgrp_id FROM disease_catalog)
JOIN subgroup_costs USING (subgrp_id)
WHERE cost IS NOT NULL
