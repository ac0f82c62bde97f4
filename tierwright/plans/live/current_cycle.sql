WITH sorted AS (
    SELECT q.*, c.n, c.quarter,
           coalesce(loatoassign IN (0, 1, 2), false) AS is_new,
           coalesce(lastinvoice > cutoff, true) AND coalesce(removalreason = 0 OR bought, false) AS keeps_going
    FROM {{queued_accounts}} q
    LEFT JOIN {{inactivity_limits}} USING (dataset)
    LEFT JOIN {{recent_buyers}} USING (dataset, padded)
    LEFT JOIN {{valid_campaigns}} c ON c.campaign = currcamp
)
SELECT dataset, accountnumber,
       if(keeps_going AND NOT is_new, sorted.quarter, began.month + 4)::DECIMAL(18, 2) AS kpi_val_nr,
       NULL::VARCHAR AS kpi_val_txt, currcamp AS campaign
FROM sorted LEFT JOIN {{valid_campaigns}} began ON began.n = sorted.n - if(is_new, loatoassign, 0)
