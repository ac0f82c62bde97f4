-- One row per queued account: its sales summed anew over the stored cycle, with their tier and gap.
WITH summed AS (
    SELECT DISTINCT dataset, accountnumber, padded, currcamp AS campaign, cycle, open_invoices,
           (closed_sales + open_sales)::DECIMAL(18, 2) AS achieved_sales
    FROM {{cycle_sales}}
)
SELECT s.*, max(tier) FILTER (threshold <= greatest(achieved_sales, 0)) AS achieved_tier,
       (min(threshold - achieved_sales) FILTER (threshold > greatest(achieved_sales, 0)))::DECIMAL(18, 2)
           AS next_tier_gap
FROM summed s LEFT JOIN {{rungs}} r ON r.dataset = s.dataset AND cycle_id = cycle
GROUP BY ALL
