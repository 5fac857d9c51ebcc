WITH {{event_log}},
v AS (SELECT date_trunc('hour', in_ts) AS hin, date_trunc('hour', out_ts) AS hout FROM stays_v WHERE stay_valid),
hours AS (
    SELECT unnest(generate_series((SELECT min(hin) FROM v), (SELECT max(hout) FROM v), INTERVAL 1 HOUR)) AS hour_start
)
SELECT h.hour_start,
    (SELECT count(*) FROM v WHERE v.hin = h.hour_start)::BIGINT AS arrivals,
    (SELECT count(*) FROM v WHERE v.hout = h.hour_start)::BIGINT AS departures,
    (SELECT count(*) FROM v WHERE v.hin <= h.hour_start AND v.hout > h.hour_start)::BIGINT AS present
FROM hours h
