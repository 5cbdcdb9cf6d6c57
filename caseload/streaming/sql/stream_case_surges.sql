WITH weeks AS (
    SELECT disease_name AS disease,
           date_trunc('week', recorded_at)::DATE AS week_start,
           count(DISTINCT update_id) AS new_cases
    FROM patient_updates
    WHERE update_kind = 'add' AND recorded_at IS NOT NULL AND disease_name IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, (SELECT coalesce(sum(e.new_cases), 0) / 4
               FROM weeks e
               WHERE e.disease = w.disease
                 AND e.week_start BETWEEN w.week_start - 28 AND w.week_start - 7) AS baseline
    FROM weeks w
    WHERE week_start >= (SELECT min(week_start) + 28 FROM weeks)
)
SELECT * FROM judged WHERE new_cases >= 5 AND new_cases > 2 * baseline
