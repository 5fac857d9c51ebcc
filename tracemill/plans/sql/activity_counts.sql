WITH {{event_log}}
SELECT activity, count(*)::BIGINT AS events, count(DISTINCT stay_id)::BIGINT AS cases
FROM clean_log GROUP BY activity
