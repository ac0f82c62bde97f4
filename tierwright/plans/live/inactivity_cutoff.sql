SELECT dataset, accountnumber, lastinvoice, cutoff
FROM {{queued_accounts}} LEFT JOIN {{inactivity_limits}} USING (dataset)
