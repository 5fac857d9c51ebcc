WITH {{event_log}}
SELECT * FROM raw_log WHERE activity IN ('Vital sign check', 'Medicine reconciliation', 'Medicine dispensations')
