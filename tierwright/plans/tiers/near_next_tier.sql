SELECT dataset, unitlevel, levelcode,
       row_number() OVER (PARTITION BY dataset, unitlevel, levelcode ORDER BY next_tier_gap, accountnumber)::INT
           AS place,
       accountnumber, achieved_tier, next_tier_gap
FROM {{account_scorecard}} JOIN {{placed_accounts}} USING (dataset, accountnumber)
WHERE achieved_sales > 0 AND next_tier_gap IS NOT NULL AND removalreason = 0 AND status = 0
QUALIFY place <= 10
