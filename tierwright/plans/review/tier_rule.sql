SELECT a.dataset, accountnumber, campaign,
       CASE treatment WHEN 'reviewed' THEN tier WHEN 'carried' THEN official ELSE 1 END
           ::DECIMAL(18, 2) AS kpi_value,
       CASE treatment
           WHEN 'reviewed' THEN 'AWS: ' || if(qualified < 0, '-', '')
               || coalesce(nullif(rtrim(trim(abs(qualified)::VARCHAR, '0'), '.'), ''), '0')
           WHEN 'carried' THEN prior_notes['SEGMENT'] END AS kpi_log
FROM {{closing_accounts}} a
LEFT JOIN {{tier_bands}} b
    ON b.dataset = a.dataset AND cycle_id = coalesce(last_cycle, cycle) AND low <= qualified AND qualified < high
WHERE list_has_any(codes, ['CURR_CYCL_ID_NR', 'PRV_CYCL_ID_NR', 'QLFD_SLS_AMT', 'SEGMENT'])
  AND (removalreason = 0 OR kpi_value <> official)
