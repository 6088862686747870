-- Conversion lift and implied elasticity per channel and discount tier.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, channel, discount_pct, converted FROM sessions),
g AS (SELECT channel, discount_pct, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS conversions,
             CAST(COUNT(*) FILTER (WHERE converted) AS DOUBLE) / COUNT(*) AS cvr FROM s GROUP BY 1, 2),
b AS (SELECT g.*, MAX(CASE WHEN discount_pct = 0 THEN cvr END) OVER (PARTITION BY channel) AS baseline_cvr FROM g),
l AS (SELECT b.*, CASE WHEN baseline_cvr <> 0 THEN cvr / baseline_cvr - 1 END AS lift FROM b)
SELECT channel, discount_pct, CAST(sessions AS BIGINT) AS sessions, CAST(conversions AS BIGINT) AS conversions,
       cvr, baseline_cvr, lift, CASE WHEN discount_pct <> 0 THEN lift / (-discount_pct) END AS implied_elasticity
FROM l
