WITH {{event_log}}
SELECT ts, stay_id, delta::INTEGER AS delta, level::BIGINT AS level FROM timeline
