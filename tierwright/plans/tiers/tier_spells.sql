WITH runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY dataset, accountnumber, tier ORDER BY n) AS run
    FROM {{held_tiers}}
)
SELECT dataset, accountnumber, min(campaign) AS first_campaign, max(campaign) AS last_campaign, tier,
       count(*)::INT AS campaign_count,
       lag(tier) OVER (PARTITION BY dataset, accountnumber ORDER BY min(campaign)) AS previous_tier
FROM runs GROUP BY dataset, accountnumber, tier, run
