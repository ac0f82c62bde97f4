SELECT dataset, accountnumber, campaign, kpi_value AS qualified FROM kpi_history WHERE kpi_cd = 'QLFD_SLS_AMT'
