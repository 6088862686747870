-- Orders breaking a pricing rule, first failing rule first.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
s AS (SELECT DISTINCT ON (session_id) session_id, channel, campaign_id, discount_pct, CAST(timestamp AS DATE) AS day FROM sessions),
j AS (SELECT o.*, p.base_price_usd AS list_price, p.product IS NOT NULL AS known,
             s.session_id IS NOT NULL AS s_exists, s.channel AS s_channel, s.campaign_id AS s_campaign,
             s.discount_pct AS s_discount, s.day AS s_day
      FROM o LEFT JOIN products p ON o.product = p.product LEFT JOIN s ON o.session_id = s.session_id),
r AS (SELECT order_id, CASE
        WHEN NOT known THEN 'unknown_product'
        WHEN CAST(base_price_usd AS DECIMAL(18,2)) IS DISTINCT FROM CAST(list_price AS DECIMAL(18,2)) THEN 'list_price'
        WHEN CAST(final_price_usd AS DECIMAL(18,2)) IS DISTINCT FROM ROUND(CAST(base_price_usd AS DECIMAL(18,2)) * (1 - CAST(discount_pct AS DECIMAL(12,8))), 2) THEN 'final_price'
        WHEN CAST(revenue_usd AS DECIMAL(18,2)) IS DISTINCT FROM CAST(final_price_usd AS DECIMAL(18,2)) * quantity THEN 'revenue'
        WHEN s_exists AND (channel IS DISTINCT FROM s_channel OR campaign_id IS DISTINCT FROM s_campaign
                           OR discount_pct IS DISTINCT FROM s_discount OR order_date IS DISTINCT FROM s_day) THEN 'session_mismatch'
      END AS reason FROM j)
SELECT order_id, reason FROM r WHERE reason IS NOT NULL
