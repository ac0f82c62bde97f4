-- Each ladder as disjoint ranges of amounts, from `low` up to but not including `high`, with the tier they earn.
WITH steps AS (
    SELECT dataset, cycle_id, if(threshold <= 0, -1e20::DECIMAL(24, 2), threshold) AS low, max(tier) AS tier
    FROM {{rungs}} WHERE threshold IS NOT NULL GROUP BY ALL
)
SELECT dataset, cycle_id, low, coalesce(lead(low) OVER up, 1e20::DECIMAL(24, 2)) AS high, max(tier) OVER up AS tier
FROM steps WINDOW up AS (PARTITION BY dataset, cycle_id ORDER BY low)
