WITH {{event_log}}
SELECT array_to_string(trace, ',') AS variant_text, trace AS variant, count(*)::BIGINT AS n_cases
FROM traces_t GROUP BY trace
