WITH {{event_log}}
SELECT activity AS src, next_activity AS dst, count(*)::BIGINT AS n_transitions,
       count(date_diff('microsecond', timestamps, next_ts))::BIGINT AS n_timed,
       avg(date_diff('microsecond', timestamps, next_ts) / 60000000.0) AS mean_gap_min,
       quantile_cont(date_diff('microsecond', timestamps, next_ts) / 60000000.0, 0.5) AS median_gap_min
FROM succ WHERE next_activity IS NOT NULL
GROUP BY activity, next_activity
