SELECT DISTINCT invoices.*,
       CASE WHEN coalesce(ltrim(invoiceaccount, ' '), '') = '' THEN 'no_account'
            WHEN campaign IS NULL THEN 'bad_campaign'
            WHEN invoicedate IS NULL THEN 'no_date'
            WHEN invoiceamount IS NULL OR awardsales IS NULL THEN 'no_amount' END AS reject_reason
FROM invoices LEFT JOIN {{valid_campaigns}} ON campaign = purpose
