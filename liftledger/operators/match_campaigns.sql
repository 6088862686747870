-- Every distinct visit paired with each campaign live on its day.
WITH v AS (SELECT DISTINCT ON (visit_key) visit_key, channel, CAST(timestamp AS DATE) AS visit_date FROM visits)
SELECT v.visit_key, c.campaign_id, c.discount_pct, v.visit_date
FROM v JOIN channels ch ON ch.channel = v.channel AND ch.is_paid
JOIN campaigns c ON c.channel = v.channel AND c.start_date <= v.visit_date AND v.visit_date <= c.end_date
