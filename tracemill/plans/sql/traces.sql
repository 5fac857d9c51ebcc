WITH {{event_log}}
SELECT stay_id, trace, n_events::BIGINT AS n_events FROM traces_t
