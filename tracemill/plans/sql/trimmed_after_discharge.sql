WITH {{event_log}},
d AS (
    SELECT 'vitalsign' AS table_name, stay_id, charttime FROM vitalsign
    UNION ALL SELECT 'medrecon', stay_id, charttime FROM medrecon
    UNION ALL SELECT 'pyxis', stay_id, charttime FROM pyxis
),
m AS (
    SELECT d.table_name,
        CASE WHEN regexp_full_match(d.charttime, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
             THEN TRY_CAST(d.charttime AS TIMESTAMP) END AS ts, s.out_ts
    FROM d JOIN stays s ON s.stay_id = d.stay_id
)
SELECT table_name, count(*)::BIGINT AS rows_matched,
       count(*) FILTER (WHERE ts >= out_ts)::BIGINT AS rows_trimmed,
       (count(*) - count(*) FILTER (WHERE ts >= out_ts))::BIGINT AS rows_kept
FROM m GROUP BY table_name
