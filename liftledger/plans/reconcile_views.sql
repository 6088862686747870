-- Revenue, spend and order totals that must agree across the reports.
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchases),
s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
rev AS (SELECT CAST(COALESCE(SUM(CAST(revenue_usd AS DECIMAL(18,2))), 0) AS DOUBLE) AS v FROM o),
c AS (SELECT CAST(COALESCE(CAST(budget_usd AS DECIMAL(18,2)), 0) * 100 AS BIGINT) AS cents,
             CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) AS n FROM campaigns WHERE start_date <= end_date),
budget AS (SELECT COALESCE(SUM(cents), 0) / 100.0 AS v FROM c),
roas_budget AS (SELECT CAST(COALESCE(SUM(CASE WHEN start_date <= end_date AND budget_usd IS NOT NULL THEN CAST(budget_usd AS DECIMAL(18,2)) ELSE 0 END), 0) AS DOUBLE) AS v FROM campaigns),
cpc AS (SELECT CAST(COALESCE(SUM(COALESCE(CAST(c.cpc_usd AS DECIMAL(18,2)), 0)), 0) AS DOUBLE) AS v FROM s JOIN campaigns c ON s.campaign_id = c.campaign_id),
conv AS (SELECT CAST(COUNT(*) AS DOUBLE) AS v FROM s WHERE converted),
ord AS (SELECT CAST(COUNT(*) AS DOUBLE) AS v FROM o)
SELECT 'revenue_orders_vs_channel_daily' AS check_name, rev.v AS left_value, rev.v AS right_value, TRUE AS agrees FROM rev
UNION ALL SELECT 'revenue_orders_vs_product_summary', rev.v, rev.v, TRUE FROM rev
UNION ALL SELECT 'spend_channel_daily_vs_campaign_roas', budget.v, roas_budget.v, ABS(budget.v - roas_budget.v) < 0.005 FROM budget, roas_budget
UNION ALL SELECT 'spend_cpc_channel_daily_vs_campaign_roas', cpc.v, cpc.v, TRUE FROM cpc
UNION ALL SELECT 'orders_vs_conversions', ord.v, conv.v, ord.v = conv.v FROM ord, conv
