-- Budget spread over each valid campaign window, to the cent.
WITH c AS (
  SELECT campaign_id, channel, start_date,
         CAST(COALESCE(CAST(budget_usd AS DECIMAL(18,2)), 0) * 100 AS BIGINT) AS cents,
         CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS n
  FROM campaigns WHERE start_date <= end_date
), d AS (SELECT *, unnest(range(n)) AS i FROM c)
SELECT campaign_id, channel, CAST(start_date + CAST(i AS INTEGER) AS DATE) AS day,
       ((cents - (((cents % n) + n) % n)) // n + CASE WHEN i < (((cents % n) + n) % n) THEN 1 ELSE 0 END) / 100.0 AS spend_usd
FROM d
