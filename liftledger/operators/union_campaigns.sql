-- Stored campaigns plus the plans numbered after the stored mark.
WITH m AS (SELECT COALESCE(MAX(CAST(substr(campaign_id, 4) AS BIGINT)), 0) AS mark FROM campaigns)
SELECT campaign_id, channel, campaign_name, start_date, end_date, discount_pct, budget_usd, cpc_usd FROM campaigns
UNION ALL
SELECT printf('CMP%04d', (SELECT mark FROM m) + ROW_NUMBER() OVER (ORDER BY plan_key)), channel,
       CASE WHEN phrase IS NOT NULL THEN
         array_to_string(list_transform(string_split(replace(channel, '_', ' '), ' '), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ')
         || ' – ' || substr(phrase, 1, 40) END,
       start_date, CAST(start_date + length_days AS DATE), discount_pct,
       CAST(CAST(budget_usd AS DECIMAL(18,2)) AS DOUBLE), CAST(CAST(cpc_usd AS DECIMAL(18,2)) AS DOUBLE)
FROM campaign_plans
