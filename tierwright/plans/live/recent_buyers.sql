-- Padded account numbers with a purchase after their market's cutoff.
SELECT dataset, invoiceaccount AS padded, true AS bought
FROM invoices JOIN {{inactivity_limits}} USING (dataset)
GROUP BY dataset, invoiceaccount
HAVING bool_or(invoicetype = 1 AND invoiceamount > 0 AND invoicedate > cutoff)
