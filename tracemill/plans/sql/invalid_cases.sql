WITH {{event_log}},
bad AS (
    SELECT stay_id, subject_id,
        CASE WHEN in_ts IS NULL THEN 'missing_intime'
             WHEN out_ts IS NULL THEN 'missing_outtime'
             WHEN out_ts <= in_ts THEN 'not_after' END AS reason
    FROM stays
),
lost AS (SELECT stay_id, count(*) AS n FROM raw_log GROUP BY stay_id)
SELECT b.stay_id, b.subject_id, b.reason, coalesce(l.n, 0)::BIGINT AS raw_events
FROM bad b LEFT JOIN lost l ON b.stay_id = l.stay_id
WHERE b.reason IS NOT NULL
