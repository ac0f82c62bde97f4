WITH known AS {{valid_campaigns}}, dated AS (
    SELECT invoice_id, i.dataset, purpose, first(campnumber ORDER BY enddate, campnumber) AS dated_campaign
    FROM invoices i LEFT JOIN campaign_calendar k ON k.dataset = i.dataset AND enddate >= invoicedate::DATE
    GROUP BY ALL
)
SELECT invoice_id, b.quarter AS quarter_number, b.place AS quarter_position, b.month + 4 AS newcomer_cycle,
       earlier.campaign AS previous_campaign, review.campaign AS review_campaign, enddate + 1 AS review_date,
       dated_campaign, b.n - d.n AS campaign_offset
FROM dated
LEFT JOIN known b ON b.campaign = purpose
LEFT JOIN known d ON d.campaign = dated_campaign
LEFT JOIN known earlier ON earlier.n = b.n - 1
LEFT JOIN known review ON review.period = b.period AND review.place = 3
LEFT JOIN campaign_calendar k ON k.dataset = dated.dataset AND campnumber = review.campaign
