-- 95% log-risk-ratio interval of each tier's conversion lift over the channel's zero-discount baseline.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, channel, discount_pct, converted FROM sessions),
g AS (SELECT channel, discount_pct, COUNT(*) AS n, COUNT(*) FILTER (WHERE converted) AS c FROM s GROUP BY 1, 2),
b AS (SELECT g.*, MAX(CASE WHEN discount_pct = 0 THEN n END) OVER (PARTITION BY channel) AS n0,
             MAX(CASE WHEN discount_pct = 0 THEN c END) OVER (PARTITION BY channel) AS c0 FROM g),
r AS (SELECT *, CASE WHEN c > 0 AND c0 > 0 THEN LN((CAST(c AS DOUBLE) / n) / (CAST(c0 AS DOUBLE) / n0)) END AS lr,
             CASE WHEN c > 0 AND c0 > 0 THEN SQRT(1.0 / c - 1.0 / n + 1.0 / c0 - 1.0 / n0) END AS se
      FROM b WHERE discount_pct <> 0)
SELECT channel, discount_pct, CAST(n AS BIGINT) AS sessions, CAST(c AS BIGINT) AS conversions,
       EXP(lr) - 1 AS lift, EXP(lr - 1.959963984540054 * se) - 1 AS lift_low, EXP(lr + 1.959963984540054 * se) - 1 AS lift_high,
       (EXP(lr - 1.959963984540054 * se) - 1 > 0) OR (EXP(lr + 1.959963984540054 * se) - 1 < 0) AS significant
FROM r
