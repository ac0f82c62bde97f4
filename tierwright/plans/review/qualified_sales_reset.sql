SELECT dataset, accountnumber, currcamp AS campaign, 0::DECIMAL(18, 2) AS kpi_value, NULL::VARCHAR AS kpi_log
FROM {{newcomer_accounts}}
