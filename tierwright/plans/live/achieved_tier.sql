SELECT q.dataset, accountnumber, tier::DECIMAL(18, 2) AS kpi_val_nr, NULL::VARCHAR AS kpi_val_txt,
       currcamp AS campaign
FROM {{queued_accounts}} q
LEFT JOIN {{tier_bands}} b ON b.dataset = q.dataset AND cycle_id = cycle AND low <= sales AND sales < high
