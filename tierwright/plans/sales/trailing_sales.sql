WITH sold AS {{monthly_sales}}
SELECT dataset, accountnumber, a.campaign, a.amount AS campaign_amount,
       sum(b.amount)::DECIMAL(18, 2) AS trailing_amount, count(*)::INT AS campaigns_with_rows
FROM sold a JOIN sold b USING (dataset, accountnumber) WHERE a.n - b.n IN (0, 1, 2) GROUP BY ALL
