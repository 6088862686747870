-- Running budget spend, attributed revenue and ROAS per campaign and day of its window.
WITH c AS (
  SELECT campaign_id, start_date, end_date,
         CAST(COALESCE(CAST(budget_usd AS DECIMAL(18,2)), 0) * 100 AS BIGINT) AS cents,
         CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS n
  FROM campaigns WHERE start_date <= end_date
), d AS (SELECT *, unnest(range(n)) AS i FROM c),
days AS (SELECT campaign_id, CAST(start_date + CAST(i AS INTEGER) AS DATE) AS day,
                (cents - (((cents % n) + n) % n)) // n + CASE WHEN i < (((cents % n) + n) % n) THEN 1 ELSE 0 END AS spend_cents
         FROM d),
o AS (SELECT DISTINCT ON (order_id) order_id, campaign_id, order_date, revenue_usd FROM purchases WHERE campaign_id IS NOT NULL)
SELECT x.campaign_id, x.day,
       SUM(y.spend_cents) / 100.0 AS spend_to_date,
       CAST(COALESCE((SELECT SUM(CAST(o.revenue_usd AS DECIMAL(18,2))) FROM o WHERE o.campaign_id = x.campaign_id AND o.order_date <= x.day), 0) AS DOUBLE) AS revenue_to_date,
       CAST(COALESCE((SELECT SUM(CAST(o.revenue_usd AS DECIMAL(18,2))) FROM o WHERE o.campaign_id = x.campaign_id AND o.order_date <= x.day), 0) AS DOUBLE)
         / NULLIF(SUM(y.spend_cents) / 100.0, 0) AS roas_to_date
FROM days x JOIN days y ON x.campaign_id = y.campaign_id AND y.day <= x.day
GROUP BY x.campaign_id, x.day
