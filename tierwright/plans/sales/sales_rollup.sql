SELECT dataset, grouping(mailplan) = 1 AS all_plans, mailplan, grouping(campaign) = 1 AS all_campaigns, campaign,
       sum(amount)::DECIMAL(18, 2) AS award_sales, count(DISTINCT accountnumber) AS account_count
FROM {{monthly_sales}} LEFT JOIN {{placed_accounts}} USING (dataset, accountnumber)
GROUP BY dataset, CUBE (mailplan, campaign)
