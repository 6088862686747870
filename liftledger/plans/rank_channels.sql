-- Channels ranked by conversion rate, ties by name.
WITH b AS (SELECT channel, COUNT(*) AS sessions, AVG(CASE WHEN converted THEN 1.0 ELSE 0.0 END) AS cvr
           FROM (SELECT DISTINCT ON (session_id) session_id, channel, converted FROM sessions) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cvr DESC, channel) AS INTEGER) AS rank, channel, CAST(sessions AS BIGINT) AS sessions, cvr FROM b
