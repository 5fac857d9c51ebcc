WITH {{event_log}},
c AS (SELECT acuity_case, sum(n_events) AS n FROM cohort_z GROUP BY acuity_case)
SELECT acuity_case, n::BIGINT AS n_events, n / sum(n) OVER () AS share FROM c
