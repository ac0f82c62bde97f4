SELECT dataset, campaign, tier, count(*) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, campaign) AS account_share,
       coalesce(sum(qualified), 0)::DECIMAL(18, 2) AS qualified_sales
FROM {{recorded_tiers}} LEFT JOIN {{recorded_sales}} USING (dataset, accountnumber, campaign)
GROUP BY dataset, campaign, tier
