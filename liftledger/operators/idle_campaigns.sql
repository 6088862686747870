-- Stored campaigns no stored session is attributed to.
SELECT campaign_id, channel, start_date, end_date, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS window_days, budget_usd
FROM campaigns c WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.campaign_id = c.campaign_id)
