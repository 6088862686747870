-- Observed engagement per channel and conversion against the expected values.
WITH s AS (SELECT DISTINCT ON (session_id) session_id, channel, converted, session_duration_s, pages_viewed FROM sessions),
g AS (SELECT channel, converted, COUNT(*) AS sessions,
             EXP(AVG(CASE WHEN session_duration_s >= 1 THEN LN(session_duration_s) END)) AS geo_mean_duration_s,
             STDDEV_SAMP(CASE WHEN session_duration_s >= 1 THEN LN(session_duration_s) END) AS log_sd_duration,
             AVG(CAST(pages_viewed AS DOUBLE)) AS mean_pages
      FROM s GROUP BY 1, 2)
SELECT g.channel, g.converted, CAST(g.sessions AS BIGINT) AS sessions, g.geo_mean_duration_s, g.log_sd_duration, g.mean_pages,
       CAST(COALESCE(c.base_duration_s, 150) AS DOUBLE) * CASE WHEN g.converted THEN 1.6 ELSE 1.0 END AS expected_duration_s,
       CAST(COALESCE(c.base_pages, 3) AS DOUBLE) * CASE WHEN g.converted THEN 1.4 ELSE 1.0 END AS expected_pages
FROM g LEFT JOIN channels c USING (channel)
