SELECT q.dataset, accountnumber, period, amount, tier
FROM {{quarterly_sales}} q
LEFT JOIN {{tier_bands}} b ON b.dataset = q.dataset AND cycle_id = quarter AND low <= amount AND amount < high
