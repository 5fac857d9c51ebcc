WITH {{event_log}}
SELECT stay_id, first(acuity ORDER BY timestamps ASC NULLS LAST, rnk) FILTER (WHERE acuity IS NOT NULL) AS acuity_first
FROM ranked GROUP BY stay_id
