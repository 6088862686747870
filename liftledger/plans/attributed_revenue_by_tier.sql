-- Attributed orders by channel and discount tier, beside the channel's unattributed orders.
WITH o AS (SELECT DISTINCT order_id, channel, discount_pct, campaign_id, CAST(revenue_usd AS DECIMAL(18,2)) AS r,
                  CAST(gross_margin_usd AS DECIMAL(18,2)) AS m FROM purchases),
b AS (SELECT channel, COUNT(*) AS n, SUM(r) AS r, SUM(m) AS m FROM o WHERE campaign_id IS NULL GROUP BY 1),
a AS (SELECT channel, discount_pct, COUNT(*) AS n, SUM(r) AS r, SUM(m) AS m FROM o WHERE campaign_id IS NOT NULL GROUP BY 1, 2)
SELECT a.channel, a.discount_pct, a.n AS orders, CAST(COALESCE(a.r, 0) AS DOUBLE) AS revenue_usd,
       CAST(COALESCE(a.m, 0) AS DOUBLE) AS gross_margin_usd, COALESCE(b.n, 0) AS baseline_orders,
       CAST(COALESCE(b.r, 0) AS DOUBLE) AS baseline_revenue_usd, CAST(COALESCE(b.m, 0) AS DOUBLE) AS baseline_margin_usd
FROM a LEFT JOIN b USING (channel)
