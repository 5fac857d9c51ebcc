WITH {{event_log}}
SELECT stay_id, enter_ts, exit_ts, peak::BIGINT AS peak FROM peaks
