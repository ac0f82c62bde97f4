WITH planned AS (
    SELECT dataset, period, list(amount ORDER BY amount DESC) AS amounts,
           unnest([2, 3, 4, 5, 6]) AS tier, unnest([60, 35, 15, 5, 1]) AS planned_percent
    FROM {{quarterly_sales}} WHERE amount > 0 GROUP BY dataset, period
), chosen AS (SELECT *, amounts[(len(amounts) * planned_percent + 99) // 100] AS threshold FROM planned)
SELECT dataset, period, tier, threshold, len(list_filter(amounts, lambda a: a >= threshold)) AS accounts_reaching
FROM chosen
