WITH verdicts AS ({{check_patient_files}}), latest AS ({{current_files}}), arrived AS (
    SELECT * EXCLUDE (file_id, line_no) FROM ({{delivered_rows}}) JOIN latest USING (file_id)
), quarantined AS (
    WITH patients AS (FROM arrived) SELECT * EXCLUDE (problems) FROM ({{validate_patients}})
), published AS (
    FROM arrived EXCEPT ALL FROM quarantined
), reports AS (
    WITH patients AS (FROM published), leader AS (SELECT disease FROM ({{top_disease}}))
    SELECT 'top_diseases' AS item, NULL::VARCHAR AS disease, count(*) AS row_count
    FROM ({{top_diseases}})
    UNION ALL SELECT 'forecast_counts', (FROM leader), count(*)
    FROM ({{forecast_counts}})
    UNION ALL SELECT 'cause_contributions', (FROM leader), count(*)
    FROM ({{cause_contributions}})
    UNION ALL SELECT 'age_gender_distribution', (FROM leader), count(*)
    FROM ({{age_gender_distribution}})
    UNION ALL SELECT 'age_group_prevalence', (FROM leader), count(*)
    FROM ({{age_group_prevalence}})
    UNION ALL SELECT 'patient_demographics', (FROM leader), count(*)
    FROM ({{patient_demographics}})
    UNION ALL SELECT 'risk_factor_contributions', (FROM leader), count(*)
    FROM ({{risk_factor_contributions}})
    UNION ALL SELECT 'high_risk_segments', (FROM leader), count(*)
    FROM ({{high_risk_segments}})
)
FROM reports
UNION ALL SELECT 'published', NULL, count(*) FROM published
UNION ALL SELECT 'quarantined', NULL, count(*) FROM quarantined
UNION ALL SELECT 'rejected', NULL, coalesce(sum(data_lines), 0)::BIGINT
FROM verdicts WHERE NOT accepted
UNION ALL SELECT 'replaced', NULL, coalesce(sum(data_lines), 0)::BIGINT
FROM verdicts WHERE accepted AND file_id NOT IN (FROM latest)
