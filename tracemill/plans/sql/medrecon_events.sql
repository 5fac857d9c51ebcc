WITH {{event_log}}
SELECT stay_id, subject_id, hadm_id, timestamps, activity, name, gsn, ndc, etc_rn, etccode, etcdescription
FROM medrecon_ev
