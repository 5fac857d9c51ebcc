WITH {{event_log}},
per_raw AS (
    SELECT stay_id, count(*) AS n, date_diff('microsecond', min(timestamps), max(timestamps)) / 1000000.0 AS d
    FROM raw_log GROUP BY stay_id
),
per_clean AS (
    SELECT stay_id, count(*) AS n, date_diff('microsecond', min(timestamps), max(timestamps)) / 1000000.0 AS d
    FROM clean_log GROUP BY stay_id
)
SELECT 'raw' AS stage,
    (SELECT count(DISTINCT subject_id) FROM edstays)::BIGINT AS patients,
    (SELECT count(DISTINCT stay_id) FROM raw_log)::BIGINT AS cases,
    (SELECT count(*) FROM raw_log)::BIGINT AS events,
    (SELECT count(DISTINCT activity) FROM raw_log)::BIGINT AS activities,
    min(n)::BIGINT AS min_events, max(n)::BIGINT AS max_events, round(avg(n), 2) AS mean_events,
    quantile_cont(n, 0.5)::DOUBLE AS median_events,
    min(d) AS min_duration_s, max(d) AS max_duration_s, avg(d) AS mean_duration_s,
    quantile_cont(d, 0.5) AS median_duration_s
FROM per_raw
UNION ALL
SELECT 'clean',
    (SELECT count(DISTINCT subject_id) FROM clean_log)::BIGINT,
    (SELECT count(DISTINCT stay_id) FROM clean_log)::BIGINT,
    (SELECT count(*) FROM clean_log)::BIGINT,
    (SELECT count(DISTINCT activity) FROM clean_log)::BIGINT,
    min(n)::BIGINT, max(n)::BIGINT, round(avg(n), 2), quantile_cont(n, 0.5)::DOUBLE,
    min(d), max(d), avg(d), quantile_cont(d, 0.5)
FROM per_clean
