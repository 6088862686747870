-- Stored sessions renumbered without gaps by time, then numeric ID.
WITH s AS (SELECT DISTINCT session_id, timestamp FROM sessions)
SELECT session_id, CAST(ROW_NUMBER() OVER (ORDER BY timestamp, CAST(substr(session_id, 2) AS BIGINT), session_id) AS BIGINT) AS new_number,
       printf('S%07d', ROW_NUMBER() OVER (ORDER BY timestamp, CAST(substr(session_id, 2) AS BIGINT), session_id)) AS new_id
FROM s
