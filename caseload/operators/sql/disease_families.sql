WITH RECURSIVE factors AS ({{risk_factors}}), reached (disease, other) AS (
    SELECT disease_name, disease_name FROM disease_groups WHERE disease_name IS NOT NULL
    UNION
    SELECT r.disease, theirs.disease
    FROM reached r
    JOIN factors mine ON mine.disease = r.other
    JOIN factors theirs ON theirs.factor = mine.factor
), families AS (
    SELECT disease, min(other) AS family, count(*) AS family_size FROM reached GROUP BY disease
)
SELECT disease, family, family_size,
       coalesce(c.patient_count, 0) AS patient_count,
       (sum(coalesce(c.patient_count, 0)) OVER (PARTITION BY family))::BIGINT AS family_patients
FROM families
LEFT JOIN ({{disease_counts}}) c USING (disease)
