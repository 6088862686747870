-- Breaches of the documented keys between campaigns, sessions and orders.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, campaign_id, converted FROM sessions),
o AS (SELECT DISTINCT ON (order_id) order_id, session_id, campaign_id FROM purchases)
SELECT 'duplicate_campaign_id' AS check_name, CAST(COUNT(*) - COUNT(DISTINCT campaign_id) - (CASE WHEN COUNT(*) FILTER (WHERE campaign_id IS NULL) > 0 THEN 1 ELSE 0 END) AS BIGINT) AS violations FROM campaigns
UNION ALL SELECT 'duplicate_session_id', CAST(COUNT(*) - COUNT(DISTINCT session_id) - (CASE WHEN COUNT(*) FILTER (WHERE session_id IS NULL) > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM sessions
UNION ALL SELECT 'duplicate_order_id', CAST(COUNT(*) - COUNT(DISTINCT order_id) - (CASE WHEN COUNT(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM purchases
UNION ALL SELECT 'session_unknown_campaign', CAST(COUNT(*) AS BIGINT) FROM s WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
UNION ALL SELECT 'order_unknown_session', CAST(COUNT(*) AS BIGINT) FROM o WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = o.session_id)
UNION ALL SELECT 'order_unknown_campaign', CAST(COUNT(*) AS BIGINT) FROM o WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
UNION ALL SELECT 'converted_without_order', CAST(COUNT(*) AS BIGINT) FROM s WHERE converted AND NOT EXISTS (SELECT 1 FROM o WHERE o.session_id = s.session_id)
UNION ALL SELECT 'order_not_converted', CAST(COUNT(*) AS BIGINT) FROM o WHERE EXISTS (SELECT 1 FROM s WHERE s.session_id = o.session_id AND NOT s.converted)
