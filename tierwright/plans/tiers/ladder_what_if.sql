WITH graded AS (
    SELECT s.dataset, accountnumber, amount, threshold_percent,
           max(tier) FILTER (threshold <= greatest(amount, 0)) AS tier_now,
           max(tier) FILTER (threshold * threshold_percent <= greatest(amount, 0)::DECIMAL(24, 2) * 100)
               AS tier_then
    FROM (SELECT *, unnest([80, 90, 110, 125]) AS threshold_percent FROM {{quarterly_sales}}) s
    LEFT JOIN {{rungs}} r ON r.dataset = s.dataset AND cycle_id = 3
    WHERE period = '2022-Q3' GROUP BY ALL
)
SELECT dataset, threshold_percent, tier_now, tier_then, count(*) AS account_count,
       sum(amount)::DECIMAL(18, 2) AS award_sales
FROM graded GROUP BY ALL
