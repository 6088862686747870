-- Shares of sessions per channel, device and country; channels against expected weights.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, channel, device, country FROM sessions),
n AS (SELECT COUNT(*) AS total FROM s),
d AS (SELECT 'channel' AS dimension, channel AS value FROM s UNION ALL SELECT 'device', device FROM s
      UNION ALL SELECT 'country', country FROM s),
g AS (SELECT dimension, value, COUNT(*) AS sessions FROM d GROUP BY 1, 2),
w AS (SELECT 'channel' AS dimension, channel AS value, weight / SUM(weight) OVER () AS expected_share FROM channels),
j AS (SELECT COALESCE(g.dimension, w.dimension) AS dimension, COALESCE(g.value, w.value) AS value,
             COALESCE(g.sessions, 0) AS sessions, w.expected_share
      FROM g FULL JOIN w ON g.dimension = w.dimension AND g.value IS NOT DISTINCT FROM w.value)
SELECT dimension, value, CAST(sessions AS BIGINT) AS sessions, CAST(sessions AS DOUBLE) / NULLIF((SELECT total FROM n), 0) AS share,
       expected_share, CAST(sessions AS DOUBLE) / NULLIF((SELECT total FROM n), 0) - expected_share AS gap
FROM j
