-- Campaigns live on the busiest channel-day of the campaign calendar.
WITH c AS (SELECT *, CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS n FROM campaigns WHERE start_date <= end_date),
d AS (SELECT channel, CAST(start_date + CAST(unnest(range(n)) AS INTEGER) AS DATE) AS day FROM c),
pick AS (SELECT channel, day FROM d GROUP BY 1, 2 ORDER BY COUNT(*) DESC, day, channel LIMIT 1)
SELECT campaign_id, campaign_name, start_date, end_date, discount_pct FROM campaigns, pick
WHERE campaigns.channel = pick.channel AND start_date <= pick.day AND pick.day <= end_date
