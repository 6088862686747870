-- The five busiest visit days and their share of distinct visits.
WITH v AS (SELECT DISTINCT ON (visit_key) visit_key, CAST(timestamp AS DATE) AS visit_day, converted FROM visits),
d AS (SELECT visit_day, COUNT(*) AS visits, COUNT(*) FILTER (WHERE converted) AS conversions FROM v GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY visits DESC, visit_day) AS INTEGER) AS rank, visit_day, CAST(visits AS BIGINT) AS visits,
       CAST(visits AS DOUBLE) / (SELECT COUNT(*) FROM v) AS share, CAST(conversions AS BIGINT) AS conversions
FROM d ORDER BY visits DESC, visit_day LIMIT 5
