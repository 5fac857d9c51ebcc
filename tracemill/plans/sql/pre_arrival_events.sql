WITH {{event_log}}
SELECT stay_id, activity, timestamps, arrival,
       date_diff('microsecond', timestamps, arrival) / 60000000.0 AS minutes_before
FROM clean_log_h
WHERE timestamps < arrival
