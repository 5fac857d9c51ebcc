WITH t AS (
    SELECT 'edstays' AS table_name, intime AS v FROM edstays
    UNION ALL SELECT 'edstays', outtime FROM edstays
    UNION ALL SELECT 'vitalsign', charttime FROM vitalsign
    UNION ALL SELECT 'medrecon', charttime FROM medrecon
    UNION ALL SELECT 'pyxis', charttime FROM pyxis
),
shape AS (
    SELECT table_name,
        CASE WHEN v IS NULL THEN 'null'
             WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL THEN 'date_only'
             WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL THEN 'full'
             ELSE 'bad' END AS k
    FROM t
),
counts AS (
    SELECT 'edstays' AS table_name, count(*) AS n FROM edstays
    UNION ALL SELECT 'triage', count(*) FROM triage
    UNION ALL SELECT 'diagnosis', count(*) FROM diagnosis
    UNION ALL SELECT 'vitalsign', count(*) FROM vitalsign
    UNION ALL SELECT 'medrecon', count(*) FROM medrecon
    UNION ALL SELECT 'pyxis', count(*) FROM pyxis
),
s AS (
    SELECT table_name, count(*) FILTER (WHERE k = 'null') AS null_times,
           count(*) FILTER (WHERE k = 'date_only') AS date_only_times,
           count(*) FILTER (WHERE k = 'bad') AS bad_times
    FROM shape GROUP BY table_name
)
SELECT c.table_name, c.n::BIGINT AS rows_read, c.n::BIGINT AS rows_written,
       coalesce(s.null_times, 0)::BIGINT AS null_times, coalesce(s.date_only_times, 0)::BIGINT AS date_only_times,
       coalesce(s.bad_times, 0)::BIGINT AS bad_times
FROM counts c LEFT JOIN s ON c.table_name = s.table_name
