-- Sales by channel, device and country with all subtotals.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
o AS (SELECT session_id, COUNT(*) AS orders, SUM(revenue_usd::DECIMAL(18,2)) AS revenue, SUM(gross_margin_usd::DECIMAL(18,2)) AS margin
      FROM (SELECT DISTINCT ON (order_id) * FROM purchases) GROUP BY session_id)
SELECT COALESCE(NULLIF(CONCAT_WS(',', CASE WHEN GROUPING(channel) = 0 THEN 'channel' END, CASE WHEN GROUPING(device) = 0 THEN 'device' END,
                                 CASE WHEN GROUPING(country) = 0 THEN 'country' END), ''), 'all') AS level,
       channel, device, country, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS conversions, AVG(converted::INT) AS cvr,
       COALESCE(SUM(orders), 0)::BIGINT AS orders, COALESCE(SUM(revenue), 0)::DOUBLE AS revenue_usd, COALESCE(SUM(margin), 0)::DOUBLE AS gross_margin_usd
FROM s LEFT JOIN o USING (session_id) GROUP BY CUBE (channel, device, country)
