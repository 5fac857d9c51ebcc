WITH {{event_log}}
SELECT stay_id, timestamps, activity, acuity_case, los_min, zone, concurrency::BIGINT AS concurrency, crowded_flag
FROM crowding_log
ORDER BY stay_id, timestamps ASC NULLS LAST,
    CASE activity WHEN 'Enter the ED' THEN 0 WHEN 'Triage in the ED' THEN 1 WHEN 'Vital sign check' THEN 2
         WHEN 'Medicine reconciliation' THEN 3 WHEN 'Medicine dispensations' THEN 4
         WHEN 'Discharge from the ED' THEN 5 ELSE 6 END
LIMIT 5
