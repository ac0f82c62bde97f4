SELECT * FROM kpi_history SEMI JOIN {{valid_campaigns}} USING (campaign)
WHERE campaign <= '2022-06'
QUALIFY campaign = max(campaign) OVER (PARTITION BY dataset, accountnumber, kpi_cd)
