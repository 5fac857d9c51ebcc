WITH {{event_log}}
SELECT stay_id, subject_id, hadm_id, timestamps, activity, disposition, seq_num, icd_code, icd_version, icd_title
FROM discharge_ev
