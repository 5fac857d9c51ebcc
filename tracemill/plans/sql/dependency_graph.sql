WITH {{event_log}},
n AS (SELECT activity AS src, next_activity AS dst, count(*) AS n FROM succ
      WHERE next_activity IS NOT NULL GROUP BY ALL),
aba AS (SELECT activity AS src, next_activity AS dst, count(*) AS k FROM succ
        WHERE next2_activity = activity AND next_activity <> activity GROUP BY ALL),
j AS (
    SELECT n.*, coalesce((SELECT x.n FROM n x WHERE x.src = n.dst AND x.dst = n.src), 0) AS nb,
        coalesce((SELECT x.k FROM aba x WHERE x.src = n.src AND x.dst = n.dst), 0)
        + coalesce((SELECT x.k FROM aba x WHERE x.src = n.dst AND x.dst = n.src), 0) AS s
    FROM n
)
SELECT src, dst, n::BIGINT AS n_forward, nb::BIGINT AS n_backward,
    CASE WHEN src = dst THEN n / (n + 1.0) ELSE (n - nb) / (n + nb + 1.0) END AS dependency,
    CASE WHEN src = dst THEN 0.0 ELSE s / (s + 1.0) END AS loop2,
    (CASE WHEN src = dst THEN n / (n + 1.0) ELSE (n - nb) / (n + nb + 1.0) END) >= 0.5 AS kept
FROM j
