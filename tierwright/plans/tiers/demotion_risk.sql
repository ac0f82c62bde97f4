SELECT c.dataset, accountnumber, official AS official_tier, achieved_tier, achieved_sales,
       min(threshold - achieved_sales)::DECIMAL(18, 2) AS shortfall, next_tier_date
FROM {{account_scorecard}} c JOIN {{queued_accounts}} q USING (dataset, accountnumber)
LEFT JOIN {{rungs}} r ON r.dataset = c.dataset AND cycle_id = current_cycle AND tier >= official
WHERE current_cycle <= 4 AND removalreason = 0 AND achieved_tier < official
GROUP BY ALL
