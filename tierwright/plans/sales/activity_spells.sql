WITH paused AS (
    SELECT *, invoicedate::DATE - lag(invoicedate::DATE) OVER (
               PARTITION BY dataset, accountnumber ORDER BY invoicedate, invoice_id) AS pause
    FROM {{dated_purchases}} LEFT JOIN {{inactivity_limits}} USING (dataset)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 0 AND pause > days) OVER (
               PARTITION BY dataset, accountnumber ORDER BY invoicedate, invoice_id) AS spell
    FROM paused
)
SELECT dataset, accountnumber, spell::INT AS spell_number, min(invoicedate) AS first_purchase,
       max(invoicedate) AS last_purchase, count(*) AS purchase_count, sum(invoiceamount)::DECIMAL(18, 2) AS amount,
       first(pause ORDER BY invoicedate, invoice_id)::INT AS days_away
FROM numbered GROUP BY ALL
