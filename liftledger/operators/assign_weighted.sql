-- Weighted test cell of each distinct visit from h('discount', visit_key).
WITH k AS (SELECT DISTINCT visit_key FROM visits),
h AS (SELECT visit_key, ('0x' || substr(md5('discount:' || CAST(visit_key AS VARCHAR)), 1, 8))::BIGINT % 9 AS m FROM k)
SELECT visit_key, CASE WHEN m < 3 THEN 0.0 WHEN m < 4 THEN 0.05 WHEN m < 6 THEN 0.10 WHEN m < 7 THEN 0.15 WHEN m < 8 THEN 0.20 ELSE 0.25 END AS cell FROM h
