WITH {{event_log}}
SELECT * FROM raw_log
