WITH {{event_log}},
per AS (
    SELECT acuity_case, stay_id, count(*) FILTER (WHERE activity = 'Vital sign check') AS a_events,
        count(*) FILTER (WHERE activity = 'Vital sign check' AND next_activity = 'Vital sign check') AS loops
    FROM cohort_succ GROUP BY acuity_case, stay_id
)
SELECT acuity_case, count(*)::BIGINT AS n_cases, count(*) FILTER (WHERE loops > 0)::BIGINT AS cases_with_loop,
    count(*) FILTER (WHERE loops > 0) / count(*) AS case_share,
    sum(a_events)::BIGINT AS vital_events, sum(loops)::BIGINT AS loop_events,
    CASE WHEN sum(a_events) = 0 THEN NULL ELSE sum(loops) / sum(a_events) END AS event_share
FROM per GROUP BY acuity_case
