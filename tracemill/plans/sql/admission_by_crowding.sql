WITH {{event_log}},
c AS (SELECT crowded, disposition_case, count(*) AS n FROM crowd JOIN cohort_z USING (stay_id) GROUP BY ALL)
SELECT crowded, disposition_case, n::BIGINT AS n_cases, (sum(n) OVER (PARTITION BY crowded))::BIGINT AS row_total,
       n / sum(n) OVER (PARTITION BY crowded) AS share
FROM c
