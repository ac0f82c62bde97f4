-- Booked sales per account and valid campaign.
SELECT dataset, ltrim(accountnumber, ' ') AS accountnumber, c.*,
       coalesce(sum(awardsales), 0)::DECIMAL(18, 2) AS amount
FROM campaign_sales s JOIN {{valid_campaigns}} c ON c.campaign = s.campaign
WHERE ltrim(accountnumber, ' ') <> '' GROUP BY ALL
