SELECT *
FROM ({{typed_patients}})
WHERE disease = (SELECT disease FROM ({{top_disease}}))
