-- Campaign returns with budget spend, idle campaigns included.
WITH s AS (SELECT campaign_id, COUNT(*) AS sessions FROM (SELECT DISTINCT ON (session_id) session_id, campaign_id FROM sessions)
           WHERE campaign_id IS NOT NULL GROUP BY 1),
o AS (SELECT campaign_id, COUNT(*) AS orders, SUM(CAST(revenue_usd AS DECIMAL(18,2))) AS revenue,
             SUM(COALESCE(CAST(gross_margin_usd AS DECIMAL(18,2)), 0)) AS margin
      FROM (SELECT DISTINCT ON (order_id) order_id, campaign_id, revenue_usd, gross_margin_usd FROM purchases)
      WHERE campaign_id IS NOT NULL GROUP BY 1),
j AS (SELECT c.campaign_id, c.campaign_name, c.channel, c.discount_pct,
             COALESCE(s.sessions, 0) AS sessions, COALESCE(o.orders, 0) AS orders,
             CAST(COALESCE(o.revenue, 0) AS DOUBLE) AS revenue_usd, CAST(COALESCE(o.margin, 0) AS DOUBLE) AS gross_margin_usd,
             CASE WHEN c.start_date <= c.end_date AND c.budget_usd IS NOT NULL THEN CAST(CAST(c.budget_usd AS DECIMAL(18,2)) AS DOUBLE) ELSE 0.0 END AS spend_usd
      FROM campaigns c LEFT JOIN s USING (campaign_id) LEFT JOIN o USING (campaign_id))
SELECT campaign_id, campaign_name, channel, discount_pct, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       revenue_usd, gross_margin_usd, spend_usd, revenue_usd / NULLIF(spend_usd, 0) AS roas,
       (gross_margin_usd - spend_usd) / NULLIF(spend_usd, 0) AS roi, spend_usd / NULLIF(orders, 0) AS cost_per_order
FROM j
