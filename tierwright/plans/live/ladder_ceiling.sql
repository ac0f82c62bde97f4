SELECT q.dataset, accountnumber, period, amount, min(threshold) AS next_threshold
FROM {{quarterly_sales}} q
LEFT JOIN {{rungs}} r ON r.dataset = q.dataset AND cycle_id = quarter AND threshold > greatest(amount, 0)
GROUP BY ALL
