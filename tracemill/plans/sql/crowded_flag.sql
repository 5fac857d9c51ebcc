WITH {{event_log}}
SELECT stay_id, peak::BIGINT AS peak, threshold, crowded FROM crowd
