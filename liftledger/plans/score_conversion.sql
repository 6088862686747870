-- Model conversion rate of each distinct session.
SELECT s.session_id, s.channel, s.discount_pct, c.base_cvr, c.elasticity,
       GREATEST(0.005, LEAST(0.95, c.base_cvr * CASE WHEN s.discount_pct > 0 THEN 1 + c.elasticity * (-s.discount_pct) ELSE 1.0 END)) AS expected_cvr
FROM (SELECT DISTINCT ON (session_id) session_id, channel, discount_pct FROM sessions) s JOIN channels c USING (channel)
