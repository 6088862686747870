-- Orders, units, revenue, margin and discount given per product and discount tier.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
g AS (SELECT product, discount_pct, COUNT(*) AS orders, SUM(quantity) AS units,
             SUM(CAST(revenue_usd AS DECIMAL(18,2))) AS rev, SUM(COALESCE(CAST(gross_margin_usd AS DECIMAL(18,2)), 0)) AS margin,
             SUM((CAST(base_price_usd AS DECIMAL(18,2)) - CAST(final_price_usd AS DECIMAL(18,2))) * quantity) AS given
      FROM o GROUP BY 1, 2)
SELECT product, discount_pct, CAST(orders AS BIGINT) AS orders, CAST(COALESCE(units, 0) AS BIGINT) AS units,
       CAST(rev AS DOUBLE) AS revenue_usd, CAST(margin AS DOUBLE) AS gross_margin_usd,
       CAST(margin AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS margin_pct, CAST(given AS DOUBLE) AS discount_given_usd
FROM g
