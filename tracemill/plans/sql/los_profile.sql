WITH {{event_log}}
SELECT acuity_case, count(*)::BIGINT AS n_cases,
    quantile_cont(los_min, 0.25) AS q1_min, quantile_cont(los_min, 0.5) AS median_min,
    quantile_cont(los_min, 0.75) AS q3_min, avg(CASE WHEN los_min <= 500 THEN 1.0 ELSE 0.0 END) AS share_within_limit
FROM cohort_z WHERE los_min IS NOT NULL
GROUP BY ROLLUP (acuity_case)
