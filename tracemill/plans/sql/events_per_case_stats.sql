WITH {{event_log}},
c AS (SELECT stay_id, count(*) AS n FROM clean_log GROUP BY stay_id)
SELECT min(n)::BIGINT AS min_events, max(n)::BIGINT AS max_events, round(avg(n), 2) AS mean_events,
       quantile_cont(n, 0.5)::DOUBLE AS median_events
FROM c
