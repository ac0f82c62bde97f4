SELECT dataset, accountnumber, campaign, kpi_value AS tier, kpi_log FROM kpi_history WHERE kpi_cd = 'SEGMENT'
