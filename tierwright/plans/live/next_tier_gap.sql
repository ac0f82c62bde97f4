SELECT q.dataset, accountnumber, min(threshold - sales)::DECIMAL(18, 2) AS kpi_val_nr,
       NULL::VARCHAR AS kpi_val_txt, currcamp AS campaign
FROM {{queued_accounts}} q
LEFT JOIN {{rungs}} r ON r.dataset = q.dataset AND cycle_id = cycle AND threshold > greatest(sales, 0)
GROUP BY entry, q.dataset, accountnumber, currcamp
