SELECT dataset, accountnumber, campaign, open_invoices, achieved_sales, achieved_tier, next_tier_gap
FROM {{sales_progress}} WHERE open_invoices > 0
