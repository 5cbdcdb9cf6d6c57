SELECT (SELECT disease FROM ({{top_disease}})) AS disease,
       ({{current_count}}) AS current_count,
       year::DOUBLE AS year,
       trunc(intercept + slope * year)::BIGINT AS predicted_count
FROM (SELECT *, unnest(generate_series(2026, 2030)) AS year FROM ({{fit_trend}}))
