-- A sale raises the account's running balance over a stretch. A later return gives back the part of that stretch
-- which it is the first to fall through.
WITH entries AS (
    SELECT *, row_number() OVER in_order AS place, sum(awardsales) OVER in_order AS balance
    FROM (
        SELECT DISTINCT dataset, ltrim(invoiceaccount, ' ') AS accountnumber, invoicedate, invoice_id, purpose, awardsales
        FROM invoices WHERE invoicedate IS NOT NULL AND awardsales <> 0 AND ltrim(invoiceaccount, ' ') <> ''
    )
    WINDOW in_order AS (PARTITION BY dataset, accountnumber ORDER BY invoicedate, invoice_id)
), pairs AS (
    SELECT dataset, accountnumber, r.invoice_id AS return_id, s.invoice_id AS sale_id, r.purpose AS return_campaign,
           s.purpose AS sale_campaign,
           (min(s.balance) OVER (PARTITION BY r.invoice_id ORDER BY s.place DESC)
               - greatest(s.balance - s.awardsales, r.balance))::DECIMAL(18, 2) AS amount
    FROM entries r JOIN entries s USING (dataset, accountnumber)
    WHERE r.awardsales < 0 AND s.place < r.place
    QUALIFY amount > 0
)
FROM pairs
UNION ALL
SELECT dataset, accountnumber, invoice_id, NULL, purpose, NULL, (-awardsales - coalesce(covered, 0))::DECIMAL(18, 2)
FROM entries LEFT JOIN (SELECT return_id, sum(amount) AS covered FROM pairs GROUP BY ALL) ON return_id = invoice_id
WHERE -awardsales > coalesce(covered, 0)
