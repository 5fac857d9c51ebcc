WITH {{event_log}}
SELECT zone, count(*)::BIGINT AS n_cases, quantile_cont(los_min, 0.5) AS median_los_min FROM cohort_z GROUP BY zone
