WITH journal AS {{attributed_invoices}}, quarters AS (
    SELECT dataset, accountnumber, period, quarter, n - place + 4 AS next_n,
           coalesce(sum(awardsales), 0)::DECIMAL(18, 2) AS quarter_sales
    FROM journal GROUP BY ALL
), given_back AS (
    SELECT dataset, accountnumber, n AS next_n, sum(-awardsales)::DECIMAL(18, 2) AS returned_sales
    FROM journal WHERE awardsales < 0 GROUP BY ALL
)
SELECT dataset, accountnumber, period, quarter_sales, returned_sales,
       max(tier) FILTER (threshold <= greatest(quarter_sales, 0)) AS earned_tier,
       max(tier) FILTER (threshold <= greatest(quarter_sales - returned_sales, 0)) AS net_tier
FROM quarters JOIN given_back USING (dataset, accountnumber, next_n) JOIN {{rungs}} USING (dataset)
WHERE cycle_id = quarter GROUP BY ALL HAVING net_tier < earned_tier
