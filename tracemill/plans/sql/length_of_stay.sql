WITH {{event_log}},
i AS (
    SELECT stay_id,
        min(timestamps) FILTER (WHERE activity = 'Enter the ED') AS enter_ts,
        max(timestamps) FILTER (WHERE activity = 'Discharge from the ED') AS exit_ts
    FROM clean_log GROUP BY stay_id
)
SELECT stay_id, enter_ts, exit_ts, date_diff('microsecond', enter_ts, exit_ts) / 60000000.0 AS los_min,
    CASE WHEN date_diff('microsecond', enter_ts, exit_ts) / 60000000.0 <= 500 THEN 'Normal' ELSE 'Prolonged' END
        AS los_group
FROM i
