WITH {{event_log}},
acts AS (SELECT DISTINCT activity FROM clean_log),
n AS (SELECT activity AS src, next_activity AS dst, count(*) AS n FROM succ WHERE next_activity IS NOT NULL GROUP BY ALL),
p AS (SELECT a.activity AS a, b.activity AS b FROM acts a, acts b)
SELECT p.a, p.b,
    CASE WHEN f.n > 0 AND r.n > 0 THEN 'parallel' WHEN f.n > 0 THEN 'causal' WHEN r.n > 0 THEN 'reverse'
         ELSE 'unrelated' END AS relation
FROM p LEFT JOIN n f ON f.src = p.a AND f.dst = p.b LEFT JOIN n r ON r.src = p.b AND r.dst = p.a
