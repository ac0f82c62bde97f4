WITH links AS (
    SELECT dataset, accountnumber AS number, 'worklist' AS source FROM worklist
    UNION ALL SELECT dataset, invoiceaccount, 'invoice' FROM invoices
    UNION ALL SELECT dataset, accountnumber, 'sales' FROM campaign_sales
    UNION ALL SELECT dataset, accountnumber, 'snapshot' FROM kpi_snapshot
), stored_cycles AS (FROM {{stored_values}} WHERE cycle IS NOT NULL), failures AS (
    SELECT l.dataset, source || if(a.accountnumber IS NULL, '_orphan', '_padding') AS check_name
    FROM links l LEFT JOIN accounts a ON a.dataset = l.dataset AND ltrim(a.accountnumber, ' ') = ltrim(number, ' ')
    WHERE a.accountnumber IS NULL OR (a.accountnumber <> number AND source IN ('invoice', 'sales'))
    UNION ALL SELECT a.dataset, 'unknown_unit' FROM accounts a
    ANTI JOIN org_units u ON u.dataset = a.dataset AND unitlevel = grouplevel AND levelcode = groupcode
    UNION ALL SELECT a.dataset, 'no_stored_cycle' FROM accounts a
    ANTI JOIN stored_cycles s ON s.dataset = a.dataset AND s.accountnumber = ltrim(a.accountnumber, ' ')
    UNION ALL SELECT s.dataset, 'no_ladder' FROM stored_cycles s
    ANTI JOIN tier_ladder t ON t.dataset = s.dataset AND cycle_id = cycle
    UNION ALL SELECT a.dataset, 'ladder_not_rising' FROM {{rungs}} a SEMI JOIN {{rungs}} b
        ON b.dataset = a.dataset AND b.cycle_id = a.cycle_id AND b.tier < a.tier AND b.threshold >= a.threshold
    UNION ALL SELECT dataset, 'no_inactivity_limit' FROM worklist
    LEFT JOIN {{inactivity_limits}} USING (dataset) WHERE days IS NULL
)
SELECT dataset, check_name, count(*) AS failing_rows FROM failures GROUP BY ALL
