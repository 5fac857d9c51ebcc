WITH {{event_log}}
SELECT stay_id, subject_id, hadm_id, timestamps, activity, name, gsn, med_rn, gsn_rn FROM pyxis_ev
