-- Observed against model conversion per channel and discount tier.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, channel, discount_pct, converted FROM sessions),
g AS (SELECT channel, discount_pct, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS conversions FROM s GROUP BY 1, 2),
e AS (SELECT g.*, CAST(conversions AS DOUBLE) / sessions AS observed_cvr,
             GREATEST(0.005, LEAST(0.95, c.base_cvr * CASE WHEN g.discount_pct > 0 THEN 1 + c.elasticity * (-g.discount_pct) ELSE 1.0 END)) AS expected_cvr
      FROM g JOIN channels c USING (channel))
SELECT channel, discount_pct, CAST(sessions AS BIGINT) AS sessions, CAST(conversions AS BIGINT) AS conversions,
       observed_cvr, expected_cvr, observed_cvr - expected_cvr AS gap FROM e
