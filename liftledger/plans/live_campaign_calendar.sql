-- Campaigns live per channel and day, their discount range and the day's budget spend.
WITH c AS (
  SELECT campaign_id, channel, start_date, discount_pct,
         CAST(COALESCE(CAST(budget_usd AS DECIMAL(18,2)), 0) * 100 AS BIGINT) AS cents,
         CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS n
  FROM campaigns WHERE start_date <= end_date
), d AS (SELECT *, unnest(range(n)) AS i FROM c)
SELECT channel, CAST(start_date + CAST(i AS INTEGER) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS live_campaigns,
       MIN(discount_pct) AS min_discount, MAX(discount_pct) AS max_discount,
       SUM((cents - (((cents % n) + n) % n)) // n + CASE WHEN i < (((cents % n) + n) % n) THEN 1 ELSE 0 END) / 100.0 AS budget_usd
FROM d GROUP BY 1, 2
