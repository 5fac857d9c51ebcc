WITH {{event_log}}
SELECT zone, activity AS src, next_activity AS dst, count(*)::BIGINT AS n_transitions,
       count(DISTINCT stay_id)::BIGINT AS n_cases
FROM cohort_succ WHERE next_activity IS NOT NULL
GROUP BY zone, activity, next_activity
