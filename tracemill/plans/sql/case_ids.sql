SELECT DISTINCT subject_id, hadm_id, stay_id FROM edstays
