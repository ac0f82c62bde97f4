SELECT dataset, accountnumber, campaign,
       (any_value(kpi_val_nr) FILTER (kpi_cd = 'CURR_CYCL_ID_NR'))::INT AS current_cycle,
       (any_value(kpi_val_nr) FILTER (kpi_cd = 'PRV_CYCL_ID_NR'))::INT AS previous_cycle,
       any_value(kpi_val_nr) FILTER (kpi_cd = 'ACHVD_SLS_AMT') AS achieved_sales,
       (any_value(kpi_val_nr) FILTER (kpi_cd = 'ACHVD_SGMT_LVL_CD'))::INT AS achieved_tier,
       any_value(kpi_val_nr) FILTER (kpi_cd = 'NXT_LVL_SLS_AMT') AS next_tier_gap,
       any_value(kpi_val_txt) AS next_tier_date
FROM {{refreshed_rows}} GROUP BY dataset, accountnumber, campaign
