-- The snapshot as one row per account, with a map from code to number and the values that the rules read.
SELECT dataset, accountnumber, stored, map_keys(stored) AS codes,
       stored['CURR_CYCL_ID_NR'] AS cycle, stored['PRV_CYCL_ID_NR'] AS last_cycle,
       stored['ACHVD_SLS_AMT'] AS sales, stored['QLFD_SLS_AMT'] AS qualified,
       stored['SEGMENT'] AS official, stored['FT_SGMT_LVL_CD'] AS mark
FROM (
    SELECT dataset, accountnumber, map_from_entries(list((kpi_cd, kpi_val_nr))) AS stored
    FROM kpi_snapshot GROUP BY ALL
)
