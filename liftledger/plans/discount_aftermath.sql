-- Paid sessions by their own discount and that of the campaign that last ended before their day.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, channel, discount_pct, converted, timestamp::DATE AS day FROM sessions
           WHERE channel IN (SELECT channel FROM channels WHERE is_paid)),
p AS (SELECT s.*, (SELECT MAX(c.end_date) FROM campaigns c WHERE c.channel = s.channel AND c.start_date <= c.end_date AND c.end_date < s.day) AS ended FROM s),
d AS (SELECT p.*, (SELECT MAX(c.discount_pct) FROM campaigns c WHERE c.channel = p.channel AND c.start_date <= c.end_date AND c.end_date = p.ended) AS past_discount,
             AVG(converted::INT) OVER (PARTITION BY channel, discount_pct) AS usual_cvr FROM p)
SELECT channel, discount_pct, past_discount, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS conversions,
       AVG(converted::INT) AS cvr, AVG(day - ended) AS mean_wait_days, ANY_VALUE(usual_cvr) AS usual_cvr
FROM d GROUP BY channel, discount_pct, past_discount
