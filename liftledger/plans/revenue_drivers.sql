-- Monthly change in revenue per channel, by traffic, conversion, basket value and discounts.
WITH f AS (SELECT date_trunc('month', timestamp)::DATE AS month, channel, 1 AS s, 0 AS o, 0::DOUBLE AS l, 0::DOUBLE AS r
           FROM (SELECT DISTINCT ON (session_id) * FROM sessions)
           UNION ALL SELECT date_trunc('month', order_date)::DATE, channel, 0, 1, base_price_usd * quantity, revenue_usd
           FROM (SELECT DISTINCT ON (order_id) * FROM purchases)),
m AS (SELECT month, channel, SUM(s) AS s, SUM(o) AS o, SUM(l) AS l, SUM(r) AS r FROM f GROUP BY ALL),
b AS (SELECT m.*, p.s AS s0, p.o AS o0, p.l AS l0, p.r AS r0, p.s > 0 AND p.o > 0 AND p.l > 0 AS known
      FROM m LEFT JOIN m p ON p.channel = m.channel AND p.month = m.month - INTERVAL 1 MONTH)
SELECT month, channel, ROUND(r, 2) AS revenue_usd, ROUND(r - r0, 2) AS change_usd, CASE WHEN known THEN (s - s0) * r0 / s0 END AS traffic_usd,
       CASE WHEN known THEN (o - s * o0 / s0) * r0 / o0 END AS conversion_usd,
       CASE WHEN known THEN (l - o * l0 / o0) * r0 / l0 END AS basket_usd, CASE WHEN known THEN r - l * r0 / l0 END AS discount_usd
FROM b
