WITH bands AS {{tier_bands}}
SELECT h.dataset, accountnumber, campaign, h.tier, qualified AS qualified_sales, regular.tier AS earned_tier, kpi_log,
       if(regular.tier IS NULL, 'ungradable', 'override') AS finding
FROM {{held_tiers}} h JOIN {{recorded_sales}} USING (dataset, accountnumber, campaign)
LEFT JOIN bands regular ON regular.dataset = h.dataset AND regular.cycle_id = quarter
    AND regular.low <= qualified AND qualified < regular.high
LEFT JOIN bands graduate ON graduate.dataset = h.dataset AND graduate.cycle_id = month + 2
    AND graduate.low <= qualified AND qualified < graduate.high
WHERE place = 3 AND campaign >= '2021-03' AND kpi_log IS NOT NULL AND qualified IS NOT NULL
  AND h.tier IS DISTINCT FROM regular.tier AND h.tier IS DISTINCT FROM graduate.tier
