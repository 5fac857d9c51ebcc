WITH {{event_log}},
e AS (SELECT coalesce(sum(n_events), 0)::BIGINT AS events FROM cohort_z)
SELECT events, 5000000::BIGINT AS target_events,
       CASE WHEN events = 0 THEN NULL ELSE least(1.0, 5000000.0 / events) END AS fraction
FROM e
