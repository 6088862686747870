-- Campaigns, sessions, conversions, CVR, orders and revenue of the stored history.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, converted FROM sessions),
o AS (SELECT DISTINCT ON (order_id) order_id, revenue_usd FROM purchases)
SELECT CAST((SELECT COUNT(DISTINCT campaign_id) FROM campaigns) AS BIGINT) AS campaigns,
       CAST((SELECT COUNT(*) FROM s) AS BIGINT) AS sessions,
       CAST((SELECT COUNT(*) FILTER (WHERE converted) FROM s) AS BIGINT) AS conversions,
       (SELECT CAST(COUNT(*) FILTER (WHERE converted) AS DOUBLE) / NULLIF(COUNT(*), 0) FROM s) AS cvr,
       CAST((SELECT COUNT(*) FROM o) AS BIGINT) AS orders,
       (SELECT CAST(COALESCE(SUM(CAST(revenue_usd AS DECIMAL(18,2))), 0) AS DOUBLE) FROM o) AS revenue_usd
