SELECT dataset, accountnumber, campaign, kpi_log,
       if(regexp_full_match(kpi_log, 'AWS: -?([0-9]{1,16}|[0-9]{0,16}\.[0-9]{1,2})'),
          try_cast(kpi_log[6:] AS DECIMAL(18, 2)), NULL) AS noted_amount,
       qualified AS qualified_sales,
       if(noted_amount IS NULL, 'unreadable', if(qualified IS NULL, 'no_sales', 'differs')) AS problem
FROM {{recorded_tiers}} LEFT JOIN {{recorded_sales}} USING (dataset, accountnumber, campaign)
WHERE kpi_log IS NOT NULL AND coalesce(noted_amount <> qualified, true)
