WITH {{event_log}},
sizes AS (SELECT acuity_case, count(DISTINCT stay_id) AS n FROM cohort_succ GROUP BY ALL),
e AS (
    SELECT acuity_case, activity AS src, next_activity AS dst, count(DISTINCT stay_id) AS c
    FROM cohort_succ WHERE next_activity IS NOT NULL GROUP BY ALL
)
SELECT e.acuity_case, src, dst, c::BIGINT AS cases_with_edge, s.n::BIGINT AS n_cases, c / s.n AS share
FROM e JOIN sizes s ON e.acuity_case = s.acuity_case
