WITH used AS (
    SELECT h.* FROM {{held_tiers}} h
    JOIN accounts a ON a.dataset = h.dataset AND ltrim(a.accountnumber, ' ') = h.accountnumber
    LEFT JOIN {{valid_campaigns}} back ON back.campaign = reappcamp
    WHERE h.campaign >= '2021-03' AND h.n >= coalesce(back.n, 0)
), bests AS (
    SELECT u.dataset, u.accountnumber, u.campaign, u.n, u.tier, max(e.tier) AS previous_best
    FROM used u LEFT JOIN used e ON e.dataset = u.dataset AND e.accountnumber = u.accountnumber AND e.n < u.n
    GROUP BY ALL
)
SELECT * EXCLUDE (n), n - lag(n) OVER (PARTITION BY dataset, accountnumber ORDER BY n) AS campaigns_waited
FROM bests WHERE coalesce(tier > previous_best, true)
