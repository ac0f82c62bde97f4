SELECT dataset, accountnumber, campaign, new_invoices, achieved_sales, achieved_tier, next_tier_gap
FROM {{sales_progress}}
JOIN (
    SELECT dataset, invoiceaccount AS padded, count(*) AS new_invoices
    FROM invoices WHERE postedat > TIMESTAMP '2023-01-08' GROUP BY ALL
) USING (dataset, padded)
