SELECT q.dataset, accountnumber, currcamp AS campaign, enddate, enddate + 1 AS day_after
FROM {{queued_accounts}} q LEFT JOIN campaign_calendar k ON k.dataset = q.dataset AND campnumber = currcamp
