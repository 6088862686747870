-- Sessions and conversion rate per channel.
SELECT channel, CAST(COUNT(*) AS BIGINT) AS sessions, AVG(CASE WHEN converted THEN 1.0 ELSE 0.0 END) AS cvr
FROM (SELECT DISTINCT ON (session_id) session_id, channel, converted FROM sessions) GROUP BY 1
