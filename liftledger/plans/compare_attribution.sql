-- Orders credited to one campaign each, beside equal parts for all campaigns live on the order's day.
WITH o AS (SELECT DISTINCT ON (order_id) order_id, channel, campaign_id, order_date, CAST(revenue_usd AS DECIMAL(18,2)) AS revenue FROM purchases),
pairs AS (SELECT c.campaign_id, o.order_id, o.revenue, COUNT(*) OVER (PARTITION BY o.order_id) AS n
          FROM o JOIN campaigns c ON c.channel = o.channel AND o.order_date BETWEEN c.start_date AND c.end_date
          WHERE c.channel IN (SELECT channel FROM channels WHERE is_paid))
SELECT c.campaign_id,
       (SELECT COUNT(*) FROM o WHERE o.campaign_id = c.campaign_id) AS single_orders,
       CAST(COALESCE((SELECT SUM(revenue) FROM o WHERE o.campaign_id = c.campaign_id), 0) AS DOUBLE) AS single_revenue_usd,
       COALESCE((SELECT SUM(1.0 / n) FROM pairs p WHERE p.campaign_id = c.campaign_id), 0)::DOUBLE AS shared_orders,
       COALESCE((SELECT SUM(CAST(revenue AS DOUBLE) / n) FROM pairs p WHERE p.campaign_id = c.campaign_id), 0) AS shared_revenue_usd
FROM campaigns c
