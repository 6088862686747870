-- Daily channel report with budget spend.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, timestamp, channel, converted FROM sessions),
o AS (SELECT DISTINCT ON (order_id) order_id, order_date, channel, revenue_usd FROM purchases),
c AS (
  SELECT channel, start_date,
         CAST(COALESCE(CAST(budget_usd AS DECIMAL(18,2)), 0) * 100 AS BIGINT) AS cents,
         CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS n
  FROM campaigns WHERE start_date <= end_date
), d AS (SELECT *, unnest(range(n)) AS i FROM c),
sp AS (SELECT CAST(start_date + CAST(i AS INTEGER) AS DATE) AS day, channel,
              SUM((cents - (((cents % n) + n) % n)) // n + CASE WHEN i < (((cents % n) + n) % n) THEN 1 ELSE 0 END) AS spend_cents
       FROM d GROUP BY 1, 2),
sa AS (SELECT CAST(timestamp AS DATE) AS day, channel, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS conversions
       FROM s GROUP BY 1, 2),
oa AS (SELECT order_date AS day, channel, SUM(CAST(revenue_usd AS DECIMAL(18,2))) AS revenue FROM o GROUP BY 1, 2),
k AS (SELECT day, channel FROM sa UNION SELECT day, channel FROM oa UNION SELECT day, channel FROM sp)
SELECT k.day, k.channel, CAST(COALESCE(sa.sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(sa.conversions, 0) AS BIGINT) AS conversions,
       CAST(sa.conversions AS DOUBLE) / NULLIF(sa.sessions, 0) AS cvr,
       CAST(COALESCE(oa.revenue, 0) AS DOUBLE) AS revenue_usd,
       COALESCE(sp.spend_cents, 0) / 100.0 AS spend_usd,
       CAST(COALESCE(oa.revenue, 0) AS DOUBLE) / NULLIF(COALESCE(sp.spend_cents, 0) / 100.0, 0) AS roas
FROM k LEFT JOIN sa USING (day, channel) LEFT JOIN oa USING (day, channel) LEFT JOIN sp USING (day, channel)
