-- Campaign rows from the plans, numbered in plan_key order.
SELECT printf('CMP%04d', ROW_NUMBER() OVER (ORDER BY plan_key)) AS campaign_id, channel,
       CASE WHEN phrase IS NOT NULL THEN
         array_to_string(list_transform(string_split(replace(channel, '_', ' '), ' '), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), ' ')
         || ' – ' || substr(phrase, 1, 40) END AS campaign_name,
       start_date, CAST(start_date + length_days AS DATE) AS end_date, discount_pct,
       CAST(CAST(budget_usd AS DECIMAL(18,2)) AS DOUBLE) AS budget_usd, CAST(CAST(cpc_usd AS DECIMAL(18,2)) AS DOUBLE) AS cpc_usd
FROM campaign_plans
