WITH {{event_log}},
t AS (
    SELECT acuity_case, stay_id, list(activity ORDER BY timestamps ASC NULLS LAST, rnk) AS trace
    FROM cohort_succ GROUP BY ALL
)
SELECT acuity_case, array_to_string(trace, ',') AS variant_text, trace AS variant, count(*)::BIGINT AS n_cases
FROM t GROUP BY acuity_case, trace
