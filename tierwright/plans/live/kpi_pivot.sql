SELECT dataset, accountnumber, cycle AS curr_cycl_id_nr, last_cycle AS prv_cycl_id_nr, sales AS achvd_sls_amt,
       stored['ACHVD_SGMT_LVL_CD'] AS achvd_sgmt_lvl_cd, stored['NXT_LVL_SLS_AMT'] AS nxt_lvl_sls_amt,
       qualified AS qlfd_sls_amt, official AS segment, mark AS ft_sgmt_lvl_cd, kpi_val_txt AS new_sgmt_lvl_dt,
       list_sort(list_intersect(codes, [
           'CURR_CYCL_ID_NR', 'PRV_CYCL_ID_NR', 'ACHVD_SLS_AMT', 'ACHVD_SGMT_LVL_CD', 'NXT_LVL_SLS_AMT',
           'NEW_SGMT_LVL_DT', 'QLFD_SLS_AMT', 'SEGMENT', 'FT_SGMT_LVL_CD'
       ])) AS codes_present
FROM {{stored_values}}
LEFT JOIN (FROM kpi_snapshot WHERE kpi_cd = 'NEW_SGMT_LVL_DT') USING (dataset, accountnumber)
WHERE len(codes_present) > 0
