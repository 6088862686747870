-- Nulls in every required column; a table is accepted when it has none.
WITH n AS (
  SELECT 'campaigns' AS table_name, 'campaign_id' AS column_name, COUNT(*) FILTER (WHERE campaign_id IS NULL) AS null_rows FROM campaigns
  UNION ALL SELECT 'campaigns', 'channel', COUNT(*) FILTER (WHERE channel IS NULL) FROM campaigns
  UNION ALL SELECT 'campaigns', 'start_date', COUNT(*) FILTER (WHERE start_date IS NULL) FROM campaigns
  UNION ALL SELECT 'campaigns', 'end_date', COUNT(*) FILTER (WHERE end_date IS NULL) FROM campaigns
  UNION ALL SELECT 'campaigns', 'discount_pct', COUNT(*) FILTER (WHERE discount_pct IS NULL) FROM campaigns
  UNION ALL SELECT 'sessions', 'session_id', COUNT(*) FILTER (WHERE session_id IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'timestamp', COUNT(*) FILTER (WHERE timestamp IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'channel', COUNT(*) FILTER (WHERE channel IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'discount_pct', COUNT(*) FILTER (WHERE discount_pct IS NULL) FROM sessions
  UNION ALL SELECT 'sessions', 'converted', COUNT(*) FILTER (WHERE converted IS NULL) FROM sessions
  UNION ALL SELECT 'purchases', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'session_id', COUNT(*) FILTER (WHERE session_id IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'channel', COUNT(*) FILTER (WHERE channel IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'order_date', COUNT(*) FILTER (WHERE order_date IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'product', COUNT(*) FILTER (WHERE product IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'base_price_usd', COUNT(*) FILTER (WHERE base_price_usd IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'discount_pct', COUNT(*) FILTER (WHERE discount_pct IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'final_price_usd', COUNT(*) FILTER (WHERE final_price_usd IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM purchases
  UNION ALL SELECT 'purchases', 'revenue_usd', COUNT(*) FILTER (WHERE revenue_usd IS NULL) FROM purchases
  UNION ALL SELECT 'visits', 'visit_key', COUNT(*) FILTER (WHERE visit_key IS NULL) FROM visits
  UNION ALL SELECT 'visits', 'timestamp', COUNT(*) FILTER (WHERE timestamp IS NULL) FROM visits
  UNION ALL SELECT 'visits', 'channel', COUNT(*) FILTER (WHERE channel IS NULL) FROM visits
  UNION ALL SELECT 'visits', 'converted', COUNT(*) FILTER (WHERE converted IS NULL) FROM visits
  UNION ALL SELECT 'campaign_plans', 'plan_key', COUNT(*) FILTER (WHERE plan_key IS NULL) FROM campaign_plans
  UNION ALL SELECT 'campaign_plans', 'channel', COUNT(*) FILTER (WHERE channel IS NULL) FROM campaign_plans
  UNION ALL SELECT 'campaign_plans', 'start_date', COUNT(*) FILTER (WHERE start_date IS NULL) FROM campaign_plans
  UNION ALL SELECT 'campaign_plans', 'length_days', COUNT(*) FILTER (WHERE length_days IS NULL) FROM campaign_plans
  UNION ALL SELECT 'campaign_plans', 'discount_pct', COUNT(*) FILTER (WHERE discount_pct IS NULL) FROM campaign_plans)
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows, SUM(null_rows) OVER (PARTITION BY table_name) = 0 AS accepted FROM n
