SELECT i.dataset, i.campaign, tier, count(*) AS invoice_count, count(DISTINCT i.accountnumber) AS account_count,
       coalesce(sum(awardsales), 0)::DECIMAL(18, 2) AS award_sales
FROM {{attributed_invoices}} i
ASOF LEFT JOIN (FROM {{recorded_tiers}} JOIN {{valid_campaigns}} USING (campaign)) h
    ON h.dataset = i.dataset AND h.accountnumber = i.accountnumber AND i.n > h.n
GROUP BY 1, 2, 3
