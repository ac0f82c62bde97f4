SELECT dataset, accountnumber, bought IS NOT NULL AS bought_recently
FROM {{queued_accounts}} LEFT JOIN {{recent_buyers}} USING (dataset, padded)
