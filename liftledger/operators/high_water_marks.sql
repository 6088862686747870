-- Largest numeric ID suffix per stored table and the next ID.
WITH m AS (
  SELECT 'campaigns' AS table_name, COALESCE(MAX(CAST(substr(campaign_id, 4) AS BIGINT)), 0) AS mark FROM campaigns
  UNION ALL SELECT 'sessions', COALESCE(MAX(CAST(substr(session_id, 2) AS BIGINT)), 0) FROM sessions
  UNION ALL SELECT 'orders', COALESCE(MAX(CAST(substr(order_id, 4) AS BIGINT)), 0) FROM purchases)
SELECT table_name, CAST(mark AS BIGINT) AS mark,
       CASE table_name WHEN 'campaigns' THEN printf('CMP%04d', mark + 1) WHEN 'sessions' THEN printf('S%07d', mark + 1) ELSE printf('ORD%07d', mark + 1) END AS next_id
FROM m
