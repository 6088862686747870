-- Spells of visits per channel that no silence of more than three hours interrupts.
WITH v AS (SELECT DISTINCT ON (visit_key) visit_key, channel, timestamp, converted FROM visits),
g AS (SELECT *, COALESCE(timestamp - LAG(timestamp) OVER w > INTERVAL 3 HOUR, TRUE) AS starts
      FROM v WINDOW w AS (PARTITION BY channel ORDER BY timestamp, visit_key)),
n AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY channel ORDER BY timestamp, visit_key) AS spell FROM g),
s AS (SELECT channel, MIN(timestamp) AS first_visit, MAX(timestamp) AS last_visit, COUNT(*) AS visits,
             COUNT(*) FILTER (WHERE converted) AS conversions FROM n GROUP BY channel, spell)
SELECT *, date_diff('microsecond', last_visit, LEAD(first_visit) OVER (PARTITION BY channel ORDER BY first_visit)) / 6e7 AS silent_minutes
FROM s
