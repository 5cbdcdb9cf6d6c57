SELECT *, {{high_risk_flag}} AS high_risk, update_kind IS NOT DISTINCT FROM 'remove' AS removal
FROM (SELECT update_id, patient_id, update_kind, recorded_at, received_at, {{patient_columns}}
      FROM patient_updates)
