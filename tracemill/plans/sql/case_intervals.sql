WITH {{event_log}}
SELECT stay_id,
    min(timestamps) FILTER (WHERE activity = 'Enter the ED') AS enter_ts,
    max(timestamps) FILTER (WHERE activity = 'Discharge from the ED') AS exit_ts
FROM clean_log GROUP BY stay_id
