WITH {{event_log}}
SELECT * FROM clean_log
