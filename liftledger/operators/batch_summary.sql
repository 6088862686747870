-- Summary of the visits received on the busiest arrival day.
WITH d AS (SELECT CAST(received_at AS DATE) AS d FROM visits GROUP BY 1 ORDER BY COUNT(*) DESC, d LIMIT 1),
b AS (SELECT DISTINCT ON (visit_key) * FROM visits WHERE CAST(received_at AS DATE) = (SELECT d FROM d))
SELECT (SELECT d FROM d) AS batch_date, CAST(COUNT(*) AS BIGINT) AS visits, CAST(COUNT(*) FILTER (WHERE converted) AS BIGINT) AS conversions,
       CAST(COUNT(*) FILTER (WHERE converted) AS DOUBLE) / NULLIF(COUNT(*), 0) AS cvr,
       CAST(COALESCE(SUM(quantity) FILTER (WHERE converted), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(CAST(p.base_price_usd AS DECIMAL(18,2)) * b.quantity) FILTER (WHERE converted), 0) AS DOUBLE) AS list_value_usd
FROM b LEFT JOIN products p USING (product)
