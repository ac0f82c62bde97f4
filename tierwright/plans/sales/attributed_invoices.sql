-- Invoices with an account and a valid campaign.
SELECT *, ltrim(invoiceaccount, ' ') AS accountnumber
FROM invoices JOIN {{valid_campaigns}} ON campaign = purpose WHERE accountnumber <> ''
