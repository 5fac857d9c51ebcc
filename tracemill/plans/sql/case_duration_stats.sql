WITH {{event_log}},
c AS (
    SELECT stay_id, date_diff('microsecond', min(timestamps), max(timestamps)) / 1000000.0 AS d
    FROM clean_log GROUP BY stay_id
)
SELECT min(d) AS min_duration_s, max(d) AS max_duration_s, avg(d) AS mean_duration_s,
       quantile_cont(d, 0.5) AS median_duration_s
FROM c WHERE d IS NOT NULL
