WITH {{event_log}},
f AS (
    SELECT CASE WHEN sum(n_events) = 0 THEN NULL ELSE least(1.0, 5000000.0 / sum(n_events)) END AS fraction
    FROM cohort_z
),
r AS (
    SELECT stay_id, acuity_case,
        row_number() OVER (PARTITION BY acuity_case ORDER BY md5('42:' || CAST(stay_id AS VARCHAR)), stay_id) AS rk,
        count(*) OVER (PARTITION BY acuity_case) AS n
    FROM cohort_z
),
chosen AS (SELECT r.stay_id, r.acuity_case FROM r, f WHERE r.rk <= round_even(f.fraction * r.n, 0))
SELECT l.*, c.acuity_case FROM clean_log l JOIN chosen c ON l.stay_id = c.stay_id
