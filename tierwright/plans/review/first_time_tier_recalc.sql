SELECT dataset, accountnumber, currcamp AS campaign, NULL::DECIMAL(18, 2) AS kpi_value, NULL::VARCHAR AS kpi_log
FROM {{queued_accounts}} WHERE cycle >= 5 AND mark IS NOT NULL
