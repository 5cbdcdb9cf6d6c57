WITH usable AS ({{usable_updates}}), applied AS (
    SELECT *, high_risk AND NOT removal AS at_risk
    FROM usable u
    WHERE NOT EXISTS (
        FROM usable e
        WHERE e.patient_id = u.patient_id
          AND (e.received_at, e.update_id) < (u.received_at, u.update_id)
          AND (e.recorded_at, e.update_id) > (u.recorded_at, u.update_id))
)
SELECT update_id, patient_id, recorded_at, disease, bmi, comorbidity,
       lag(update_id) OVER arrival AS previous_update_id
FROM applied
WINDOW arrival AS (PARTITION BY patient_id ORDER BY received_at, update_id)
QUALIFY at_risk AND NOT lag(at_risk, 1, false) OVER arrival
