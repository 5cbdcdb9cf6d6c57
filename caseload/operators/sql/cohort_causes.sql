SELECT *
FROM ({{typed_disease_groups}})
WHERE disease = (SELECT disease FROM ({{top_disease}}))
