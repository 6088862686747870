-- Same-channel campaign pairs whose valid windows share a day.
WITH c AS (SELECT *, CAST(substr(campaign_id, 4) AS BIGINT) AS num FROM campaigns WHERE start_date <= end_date)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.channel,
       GREATEST(a.start_date, b.start_date) AS overlap_start, LEAST(a.end_date, b.end_date) AS overlap_end,
       CAST(date_diff('day', GREATEST(a.start_date, b.start_date), LEAST(a.end_date, b.end_date)) + 1 AS INTEGER) AS overlap_days,
       ABS(a.discount_pct - b.discount_pct) AS discount_gap
FROM c a JOIN c b ON a.channel = b.channel AND (a.num < b.num OR (a.num = b.num AND a.campaign_id < b.campaign_id))
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
