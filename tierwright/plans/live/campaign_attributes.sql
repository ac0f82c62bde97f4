SELECT dataset, accountnumber, currcamp AS campaign, month AS month_number, quarter AS quarter_number,
       place AS quarter_position, place = 3 AS ends_quarter, month + 4 AS newcomer_cycle
FROM {{queued_accounts}} LEFT JOIN {{valid_campaigns}} c ON c.campaign = currcamp
