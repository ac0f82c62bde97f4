SELECT dataset, accountnumber, period, quarter, sum(amount)::DECIMAL(18, 2) AS amount
FROM {{monthly_sales}} GROUP BY ALL
