WITH {{event_log}},
timed AS (
    SELECT c.stay_id, c.los_group, r.activity, r.timestamps, r.rnk
    FROM cohort_z c JOIN ranked r ON r.stay_id = c.stay_id
    WHERE c.los_min IS NOT NULL AND r.timestamps BETWEEN c.enter_ts AND c.exit_ts
),
steps AS (
    SELECT los_group, activity AS src, lead(activity) OVER w AS dst,
        date_diff('microsecond', timestamps, lead(timestamps) OVER w) / 60000000.0 AS minutes
    FROM timed WINDOW w AS (PARTITION BY stay_id ORDER BY timestamps, rnk)
),
sizes AS (
    SELECT count(*) FILTER (WHERE los_group = 'Normal') AS n, count(*) FILTER (WHERE los_group = 'Prolonged') AS p
    FROM cohort_z WHERE los_min IS NOT NULL
)
SELECT src, dst,
    coalesce(sum(minutes) FILTER (WHERE los_group = 'Normal'), 0) / nullif(any_value(n), 0) AS normal_min,
    coalesce(sum(minutes) FILTER (WHERE los_group = 'Prolonged'), 0) / nullif(any_value(p), 0) AS prolonged_min,
    coalesce(sum(minutes) FILTER (WHERE los_group = 'Prolonged'), 0) / nullif(any_value(p), 0)
        - coalesce(sum(minutes) FILTER (WHERE los_group = 'Normal'), 0) / nullif(any_value(n), 0) AS extra_min
FROM steps, sizes WHERE dst IS NOT NULL GROUP BY src, dst
