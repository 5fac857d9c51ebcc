WITH {{event_log}},
per AS (
    SELECT acuity_case, stay_id,
        count(*) FILTER (WHERE activity = 'Triage in the ED' AND next_activity = 'Discharge from the ED') AS k
    FROM cohort_succ GROUP BY ALL
)
SELECT acuity_case, count(*)::BIGINT AS n_cases, count(*) FILTER (WHERE k > 0)::BIGINT AS cases_with_edge,
    count(*) FILTER (WHERE k > 0) / count(*) AS share
FROM per GROUP BY acuity_case
