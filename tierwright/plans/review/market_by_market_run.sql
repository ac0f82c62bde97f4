WITH refreshed AS (FROM {{incremental_sales_refresh}} WHERE dataset NOT IN ('M02', 'M03')), new_rows AS (
    SELECT dataset, accountnumber, unnest(['ACHVD_SLS_AMT', 'ACHVD_SGMT_LVL_CD', 'NXT_LVL_SLS_AMT']) AS kpi_cd,
           campaign, unnest([achieved_sales, achieved_tier, next_tier_gap])::DECIMAL(18, 2), NULL::VARCHAR
    FROM refreshed
    EXCEPT
    SELECT dataset, accountnumber, kpi_cd, campaign, kpi_val_nr, kpi_val_txt FROM kpi_snapshot
)
FROM {{campaign_end_run}} WHERE dataset IN ('M02', 'M03')
UNION ALL
SELECT 'snapshot', * FROM new_rows
