SELECT count(DISTINCT subject_id)::BIGINT AS patients FROM edstays
