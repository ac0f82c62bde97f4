-- The ladders in terms of tiers.
SELECT dataset, cycle_id, rep_segment + 1 AS tier, sales_threshold AS threshold FROM tier_ladder
