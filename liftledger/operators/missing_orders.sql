-- Converted sessions without an order.
SELECT session_id, CAST(timestamp AS DATE) AS session_date, channel, campaign_id
FROM (SELECT DISTINCT ON (session_id) * FROM sessions) s
WHERE converted AND NOT EXISTS (SELECT 1 FROM purchases o WHERE o.session_id = s.session_id)
