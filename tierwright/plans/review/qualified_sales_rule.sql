SELECT dataset, accountnumber, campaign,
       coalesce(CASE treatment WHEN 'reviewed' THEN window_sales WHEN 'carried' THEN qualified END, 0)
           ::DECIMAL(18, 2) AS kpi_value,
       CASE treatment WHEN 'reviewed' THEN coalesce(w.kpi_log, 'AWS: 0')
                      WHEN 'carried' THEN prior_notes['QLFD_SLS_AMT'] END AS kpi_log
FROM {{closing_accounts}} LEFT JOIN {{review_window_sales}} w USING (dataset, accountnumber)
WHERE list_contains(codes, 'CURR_CYCL_ID_NR')
  AND (removalreason = 0 OR window_sales IS NOT NULL OR kpi_value <> coalesce(qualified, -1))
