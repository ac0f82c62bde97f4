WITH held AS {{held_tiers}}
SELECT a.dataset, a.campaign AS from_campaign, a.tier AS from_tier, b.tier AS to_tier, count(*) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.dataset, a.campaign, a.tier) AS account_share
FROM held a LEFT JOIN held b ON b.dataset = a.dataset AND b.accountnumber = a.accountnumber AND b.n = a.n + 3
WHERE a.place = 3 AND a.campaign <= '2022-06'
GROUP BY 1, 2, 3, 4
