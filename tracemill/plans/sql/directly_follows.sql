WITH {{event_log}}
SELECT activity AS src, next_activity AS dst, count(*)::BIGINT AS n_transitions,
       count(DISTINCT stay_id)::BIGINT AS n_cases
FROM succ WHERE next_activity IS NOT NULL
GROUP BY activity, next_activity
