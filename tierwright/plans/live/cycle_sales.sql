-- Worklist rows with the closed window of their stored cycle and what they sold in and after it.
WITH counted AS (
    SELECT q.*, c.n, if(loatoassign IN (0, 1, 2), loatoassign, if(cycle >= 5, 0, c.place)) AS closed
    FROM {{queued_accounts}} q LEFT JOIN {{valid_campaigns}} c ON c.campaign = lastcampend
), windows AS MATERIALIZED (
    SELECT counted.*, CASE closed WHEN 1 THEN lastcampend WHEN 2 THEN earlier.campaign END AS window_start
    FROM counted LEFT JOIN {{valid_campaigns}} earlier ON earlier.n = counted.n - 1
), booked AS (
    SELECT entry, sum(awardsales) AS amount
    FROM windows w JOIN campaign_sales s ON s.dataset = w.dataset AND s.accountnumber = w.padded
    WHERE window_start <= s.campaign AND s.campaign <= lastcampend GROUP BY entry
), invoiced AS (
    SELECT entry, sum(awardsales) AS amount, count(*) AS documents
    FROM windows w JOIN invoices i ON i.dataset = w.dataset AND invoiceaccount = padded AND i.purpose = currcamp
    GROUP BY entry
)
SELECT windows.*, coalesce(documents, 0) AS open_invoices,
       coalesce(booked.amount, 0)::DECIMAL(18, 2) AS closed_sales,
       coalesce(invoiced.amount, 0)::DECIMAL(18, 2) AS open_sales
FROM windows LEFT JOIN booked USING (entry) LEFT JOIN invoiced USING (entry)
