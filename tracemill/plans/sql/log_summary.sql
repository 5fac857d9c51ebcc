WITH {{event_log}}
SELECT count(DISTINCT subject_id)::BIGINT AS patients, count(DISTINCT stay_id)::BIGINT AS cases,
       count(*)::BIGINT AS events, count(DISTINCT activity)::BIGINT AS activities
FROM clean_log
