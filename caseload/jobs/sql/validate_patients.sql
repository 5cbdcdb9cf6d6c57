WITH typed AS (
    SELECT patients AS raw, {{patient_columns}}
    FROM patients
), dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(split_part(birth_date, '-', 1), '\s*\+?\d+\s*')
                THEN try_cast(regexp_extract(birth_date, '\d+') AS INTEGER) END AS born
    FROM typed
), checked AS (
    SELECT unnest(raw), concat_ws(',',
        CASE WHEN disease IS NULL OR trim(disease, ' ') = '' THEN 'no_disease' END,
        CASE WHEN born IS NULL THEN 'no_age' END,
        CASE WHEN born > 2025 THEN 'negative_age' END,
        CASE WHEN born IS NOT NULL AND try_cast(birth_date[1:4] AS DOUBLE) IS DISTINCT FROM born
             THEN 'year_conflict' END,
        CASE WHEN raw.bmi IS NOT NULL AND isfinite(dated.bmi) IS NOT TRUE THEN 'bad_bmi' END,
        CASE WHEN raw.comorbidity IS NOT NULL AND dated.comorbidity IS NULL
             THEN 'bad_comorbidity' END) AS problems
    FROM dated
)
SELECT * FROM checked WHERE problems <> ''
