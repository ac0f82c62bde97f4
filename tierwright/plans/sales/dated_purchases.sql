SELECT DISTINCT *, ltrim(invoiceaccount, ' ') AS accountnumber FROM invoices
WHERE invoicetype = 1 AND invoiceamount > 0 AND invoicedate IS NOT NULL AND accountnumber <> ''
