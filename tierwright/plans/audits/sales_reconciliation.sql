WITH journal AS (
    SELECT dataset, accountnumber, campaign, coalesce(sum(awardsales), 0)::DECIMAL(18, 2) AS invoiced
    FROM {{attributed_invoices}} GROUP BY ALL
)
SELECT dataset, accountnumber, campaign, invoiced, amount AS booked,
       (coalesce(amount, 0) - coalesce(invoiced, 0))::DECIMAL(18, 2) AS difference,
       if(amount IS NULL, 'not_booked', if(invoiced IS NULL, 'not_invoiced', 'differs')) AS kind
FROM journal FULL JOIN {{monthly_sales}} USING (dataset, accountnumber, campaign)
WHERE campaign <= '2022-11' AND difference <> 0
