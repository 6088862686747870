-- Per arrival day: visits, late ones and the largest delay.
WITH v AS (SELECT visit_key, MIN(received_at) AS received_at, ANY_VALUE(timestamp) AS timestamp FROM visits GROUP BY 1),
l AS (SELECT CAST(received_at AS DATE) AS arrival_date, date_diff('day', CAST(timestamp AS DATE), CAST(received_at AS DATE)) AS lag FROM v)
SELECT arrival_date, CAST(COUNT(*) AS BIGINT) AS visits, CAST(COUNT(*) FILTER (WHERE lag > 0) AS BIGINT) AS late_visits,
       CAST(COUNT(*) FILTER (WHERE lag > 0) AS DOUBLE) / COUNT(*) AS late_share, CAST(MAX(CASE WHEN lag > 0 THEN lag ELSE 0 END) AS INTEGER) AS max_days_late
FROM l GROUP BY 1
