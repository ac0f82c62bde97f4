WITH RECURSIVE chances AS (
    SELECT dataset, from_tier, to_tier,
           sum(account_count) / sum(sum(account_count)) OVER (PARTITION BY dataset, from_tier) AS chance
    FROM {{tier_migration}} WHERE from_campaign >= '2021-03' GROUP BY 1, 2, 3
), course AS (
    SELECT dataset, 0 AS quarters_ahead, tier, count(*)::DOUBLE AS expected_accounts
    FROM {{held_tiers}} WHERE campaign = '2022-09' GROUP BY ALL
    UNION ALL
    SELECT s.dataset, quarters_ahead + 1, coalesce(to_tier, tier), sum(expected_accounts * coalesce(chance, 1))
    FROM course s LEFT JOIN chances c ON c.dataset = s.dataset AND from_tier = tier
    WHERE quarters_ahead < 12 AND (chance IS NULL OR to_tier IS NOT NULL) GROUP BY ALL
)
SELECT * FROM course
