WITH {{event_log}}
SELECT stay_id, subject_id, hadm_id, timestamps, activity, gender, race, arrival_transport FROM enter_ev
