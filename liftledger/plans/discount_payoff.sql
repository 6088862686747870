-- Revenue and margin per session by channel and discount tier, against no discount.
WITH s AS (SELECT DISTINCT session_id, channel, discount_pct FROM sessions),
o AS (SELECT DISTINCT order_id, session_id, CAST(revenue_usd AS DECIMAL(18,2)) AS r, CAST(gross_margin_usd AS DECIMAL(18,2)) AS m
      FROM purchases),
g AS (SELECT channel, discount_pct, COUNT(DISTINCT s.session_id) AS sessions, COUNT(order_id) AS orders,
             CAST(COALESCE(SUM(r), 0) AS DOUBLE) / COUNT(DISTINCT s.session_id) AS revenue_per_session,
             CAST(COALESCE(SUM(m), 0) AS DOUBLE) / COUNT(DISTINCT s.session_id) AS margin_per_session
      FROM s LEFT JOIN o ON o.session_id = s.session_id GROUP BY 1, 2)
SELECT g.channel, g.discount_pct, g.sessions, g.orders, g.revenue_per_session, g.margin_per_session,
       b.margin_per_session AS baseline_margin, g.margin_per_session - b.margin_per_session AS margin_gain,
       NOT EXISTS (SELECT 1 FROM g x WHERE x.channel = g.channel AND (x.margin_per_session > g.margin_per_session
                   OR (x.margin_per_session = g.margin_per_session AND x.discount_pct < g.discount_pct))) AS is_best
FROM g LEFT JOIN g b ON b.channel = g.channel AND b.discount_pct = 0
