WITH known AS {{valid_campaigns}}
SELECT dataset, accountnumber, currcamp AS campaign, earlier.campaign AS previous_campaign,
       later.campaign AS next_campaign, began.campaign AS tenure_start
FROM {{queued_accounts}}
LEFT JOIN known c ON c.campaign = currcamp
LEFT JOIN known earlier ON earlier.n = c.n - 1
LEFT JOIN known later ON later.n = c.n + 1
LEFT JOIN known began ON began.n = c.n - loatoassign
