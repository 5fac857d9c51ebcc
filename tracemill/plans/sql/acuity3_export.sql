WITH {{event_log}},
f AS (
    SELECT stay_id, first(acuity ORDER BY timestamps ASC NULLS LAST, rnk) FILTER (WHERE acuity IS NOT NULL) AS acuity_case
    FROM ranked GROUP BY stay_id
)
SELECT l.stay_id, l.subject_id, l.hadm_id, strftime(l.timestamps, '%Y-%m-%d %H:%M:%S') AS timestamps,
       l.* EXCLUDE (stay_id, subject_id, hadm_id, timestamps), f.acuity_case
FROM clean_log l JOIN f ON l.stay_id = f.stay_id
WHERE f.acuity_case = 3.0
