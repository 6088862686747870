-- Visit days of the visits first received on the busiest arrival day.
WITH d AS (SELECT CAST(received_at AS DATE) AS d FROM visits GROUP BY 1 ORDER BY COUNT(*) DESC, d LIMIT 1),
f AS (SELECT visit_key, MIN(CAST(received_at AS DATE)) AS first_day, ANY_VALUE(timestamp) AS timestamp FROM visits
      WHERE CAST(received_at AS DATE) <= (SELECT d FROM d) GROUP BY 1)
SELECT CAST(timestamp AS DATE) AS visit_day, CAST(COUNT(*) AS BIGINT) AS visits FROM f WHERE first_day = (SELECT d FROM d) GROUP BY 1
