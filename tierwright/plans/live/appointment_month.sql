SELECT dataset, accountnumber, purpose, month AS appointment_month
FROM {{queued_accounts}} LEFT JOIN {{valid_campaigns}} c ON c.campaign = purpose
