SELECT DISTINCT dataset, accountnumber, kpi_cd, campaign, kpi_value, kpi_log
FROM (
    SELECT *, 'QLFD_SLS_AMT' AS kpi_cd FROM {{qualified_sales_reset}}
    UNION ALL SELECT *, 'SEGMENT' FROM {{tier_reset}}
    UNION ALL SELECT *, 'FT_SGMT_LVL_CD' FROM {{first_time_tier_recalc}}
)
