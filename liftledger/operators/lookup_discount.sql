-- Each session's campaign discount and whether it agrees with the stored one.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, campaign_id, discount_pct FROM sessions),
j AS (SELECT s.*, CASE WHEN s.campaign_id IS NULL THEN 0.0 ELSE c.discount_pct END AS campaign_discount
      FROM s LEFT JOIN campaigns c ON s.campaign_id = c.campaign_id)
SELECT session_id, campaign_id, discount_pct, campaign_discount,
       CASE WHEN campaign_discount IS NULL THEN 'unknown_campaign' WHEN campaign_discount = discount_pct THEN 'ok' ELSE 'mismatch' END AS status
FROM j
