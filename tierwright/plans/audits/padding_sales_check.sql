-- The live figures as they are, beside those from ledgers in which every number is trimmed.
WITH bare_worklist AS (SELECT * REPLACE (ltrim(accountnumber, ' ') AS accountnumber) FROM worklist),
bare_sales AS (SELECT * REPLACE (ltrim(accountnumber, ' ') AS accountnumber) FROM campaign_sales),
bare_invoices AS (SELECT * REPLACE (ltrim(invoiceaccount, ' ') AS invoiceaccount) FROM invoices),
whole AS (
    WITH worklist AS (FROM bare_worklist), campaign_sales AS (FROM bare_sales), invoices AS (FROM bare_invoices)
    FROM {{sales_progress}}
)
SELECT dataset, accountnumber, seen.achieved_sales,
       (whole.achieved_sales - seen.achieved_sales)::DECIMAL(18, 2) AS missed_sales,
       seen.achieved_tier, whole.achieved_tier AS full_tier
FROM {{sales_progress}} seen JOIN whole USING (dataset, accountnumber) WHERE missed_sales <> 0
