-- The ten campaigns with the best budget ROAS among those with spend.
WITH o AS (SELECT campaign_id, SUM(CAST(revenue_usd AS DECIMAL(18,2))) AS revenue
           FROM (SELECT DISTINCT ON (order_id) order_id, campaign_id, revenue_usd FROM purchases)
           WHERE campaign_id IS NOT NULL GROUP BY 1),
j AS (SELECT c.campaign_id, c.channel, CAST(COALESCE(o.revenue, 0) AS DOUBLE) AS revenue_usd,
             CASE WHEN c.start_date <= c.end_date AND c.budget_usd IS NOT NULL THEN CAST(CAST(c.budget_usd AS DECIMAL(18,2)) AS DOUBLE) ELSE 0.0 END AS spend_usd
      FROM campaigns c LEFT JOIN o USING (campaign_id)),
r AS (SELECT *, revenue_usd / spend_usd AS roas FROM j WHERE spend_usd > 0)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY roas DESC, campaign_id) AS INTEGER) AS rank, campaign_id, channel, revenue_usd, spend_usd, roas
FROM r ORDER BY roas DESC, campaign_id LIMIT 10
