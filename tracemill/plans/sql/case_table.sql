WITH {{event_log}}
SELECT stay_id, subject_id, hadm_id, acuity_case, disposition_case, n_events::BIGINT AS n_events FROM case_attr
