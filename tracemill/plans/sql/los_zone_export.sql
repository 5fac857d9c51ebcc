WITH {{event_log}}
SELECT * FROM cohort_log
