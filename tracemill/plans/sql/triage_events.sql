WITH {{event_log}}
SELECT stay_id, subject_id, hadm_id, timestamps, activity, temperature, heartrate, resprate, o2sat, sbp, dbp,
       pain, acuity, chiefcomplaint
FROM triage_ev
