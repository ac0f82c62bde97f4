SELECT dataset, accountnumber, lastinvoice, cutoff, max(invoicedate) AS last_purchase, official AS official_tier
FROM {{queued_accounts}} JOIN {{inactivity_limits}} USING (dataset)
JOIN {{dated_purchases}} USING (dataset, accountnumber)
WHERE (loatoassign IN (0, 1, 2)) IS NOT TRUE AND lastinvoice <= cutoff AND cutoff < invoicedate
GROUP BY ALL
