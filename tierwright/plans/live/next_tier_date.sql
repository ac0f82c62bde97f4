WITH remaining AS (
    SELECT q.*, c.n,
           if(loatoassign IN (0, 1, 2), 2 - loatoassign, if(cycle >= 5, 2, coalesce(3 - c.place, 0))) AS ahead
    FROM {{queued_accounts}} q LEFT JOIN {{valid_campaigns}} c ON c.campaign = currcamp
)
SELECT r.dataset, accountnumber, NULL::DECIMAL(18, 2) AS kpi_val_nr,
       strftime(enddate + 1, '%Y%m%d') AS kpi_val_txt, currcamp AS campaign
FROM remaining r
LEFT JOIN {{valid_campaigns}} final ON final.n = r.n + ahead
LEFT JOIN campaign_calendar k ON k.dataset = r.dataset AND campnumber = if(ahead = 0, currcamp, final.campaign)
