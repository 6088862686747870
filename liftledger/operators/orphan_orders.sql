-- Orders pointing to an unknown session or campaign.
WITH o AS (SELECT DISTINCT ON (order_id) order_id, session_id, campaign_id, order_date, revenue_usd FROM purchases)
SELECT order_id, 'unknown_session' AS problem, session_id, campaign_id, order_date, revenue_usd FROM o
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = o.session_id)
UNION ALL
SELECT order_id, 'unknown_campaign', session_id, campaign_id, order_date, revenue_usd FROM o
WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = o.campaign_id)
