-- List price, category and list value of each converted visit's basket.
SELECT v.visit_key, v.product, v.quantity, p.base_price_usd, p.category, CAST(CAST(p.base_price_usd AS DECIMAL(18,2)) * v.quantity AS DOUBLE) AS list_value_usd
FROM (SELECT DISTINCT ON (visit_key) * FROM visits WHERE converted) v LEFT JOIN products p USING (product)
