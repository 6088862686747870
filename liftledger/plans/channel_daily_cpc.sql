-- Daily channel report with spend = attributed sessions x cost per click.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, timestamp, channel, converted, campaign_id FROM sessions),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date, channel, revenue_usd FROM purchases),
sp AS (SELECT CAST(s.timestamp AS DATE) AS day, c.channel,
              SUM(COALESCE(CAST(c.cpc_usd AS DECIMAL(18,2)), 0)) AS spend
       FROM s JOIN campaigns c ON s.campaign_id = c.campaign_id GROUP BY 1, 2),
sa AS (SELECT CAST(timestamp AS DATE) AS day, channel, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS conversions
       FROM s GROUP BY 1, 2),
oa AS (SELECT order_date AS day, channel, SUM(CAST(revenue_usd AS DECIMAL(18,2))) AS revenue FROM o GROUP BY 1, 2),
k AS (SELECT day, channel FROM sa UNION SELECT day, channel FROM oa UNION SELECT day, channel FROM sp)
SELECT k.day, k.channel, CAST(COALESCE(sa.sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(sa.conversions, 0) AS BIGINT) AS conversions,
       CAST(sa.conversions AS DOUBLE) / NULLIF(sa.sessions, 0) AS cvr,
       CAST(COALESCE(oa.revenue, 0) AS DOUBLE) AS revenue_usd,
       CAST(COALESCE(sp.spend, 0) AS DOUBLE) AS spend_usd,
       CAST(COALESCE(oa.revenue, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(sp.spend, 0) AS DOUBLE), 0) AS roas
FROM k LEFT JOIN sa USING (day, channel) LEFT JOIN oa USING (day, channel) LEFT JOIN sp USING (day, channel)
