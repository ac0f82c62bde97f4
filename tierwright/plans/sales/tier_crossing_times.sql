WITH running AS (
    SELECT *, sum(coalesce(awardsales, 0)) OVER (
               PARTITION BY dataset, accountnumber, period ORDER BY invoicedate, invoice_id) AS so_far
    FROM (SELECT DISTINCT * FROM {{attributed_invoices}} WHERE invoicedate IS NOT NULL)
)
SELECT DISTINCT ON (dataset, accountnumber, period, tier)
       dataset, accountnumber, period, tier, invoice_id, invoicedate AS reached_at,
       so_far::DECIMAL(18, 2) AS running_total
FROM running JOIN {{rungs}} USING (dataset)
WHERE cycle_id = quarter AND threshold > 0 AND so_far >= threshold
ORDER BY invoicedate, invoice_id
