WITH {{event_log}},
s AS (
    SELECT 'acuity_case' AS attribute, CAST(acuity_case AS VARCHAR) AS value FROM cohort_z
    UNION ALL SELECT 'los_group', los_group FROM cohort_z
    UNION ALL SELECT 'zone', zone FROM cohort_z
    UNION ALL SELECT 'disposition_case', disposition_case FROM cohort_z
),
c AS (SELECT attribute, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY attribute, value)
SELECT attribute, value, n::BIGINT AS n_cases, n / sum(n) OVER (PARTITION BY attribute) AS share FROM c
