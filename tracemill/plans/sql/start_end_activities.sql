WITH {{event_log}},
t AS (SELECT trace[1] AS f, trace[len(trace)] AS l FROM traces_t),
u AS (SELECT f AS activity, 1 AS s, 0 AS e FROM t UNION ALL SELECT l, 0, 1 FROM t)
SELECT activity, sum(s)::BIGINT AS n_start, sum(e)::BIGINT AS n_end FROM u GROUP BY activity
