SELECT s.dataset, s.accountnumber, official AS official_tier, max(tier) AS best_earlier_tier
FROM accounts a
JOIN {{stored_values}} s ON s.dataset = a.dataset AND s.accountnumber = ltrim(a.accountnumber, ' ')
LEFT JOIN {{recorded_tiers}} h
    ON h.dataset = s.dataset AND h.accountnumber = s.accountnumber
   AND '2021-03' <= campaign AND reappcamp <= campaign AND campaign < '2022-12'
WHERE official IS NOT NULL
GROUP BY 1, 2, 3 HAVING coalesce(bool_and(tier < official), true)
