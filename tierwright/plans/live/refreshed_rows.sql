-- The six live rules run one after another, each on a snapshot of what those before it produced.
WITH queue AS (SELECT DISTINCT * FROM worklist),
cycles AS (WITH worklist AS (FROM queue) SELECT *, 'CURR_CYCL_ID_NR' AS kpi_cd FROM {{current_cycle}}),
with_sales AS (
    WITH worklist AS (FROM queue), kpi_snapshot AS (FROM cycles)
    FROM cycles
    UNION ALL SELECT *, 'PRV_CYCL_ID_NR' FROM {{previous_cycle}}
    UNION ALL SELECT *, 'ACHVD_SLS_AMT' FROM {{achieved_sales}}
    UNION ALL SELECT *, 'NEW_SGMT_LVL_DT' FROM {{next_tier_date}}
), with_tiers AS (
    WITH worklist AS (FROM queue), kpi_snapshot AS (FROM with_sales)
    FROM with_sales
    UNION ALL SELECT *, 'ACHVD_SGMT_LVL_CD' FROM {{achieved_tier}}
    UNION ALL SELECT *, 'NXT_LVL_SLS_AMT' FROM {{next_tier_gap}}
)
SELECT dataset, accountnumber, kpi_cd, kpi_val_nr, kpi_val_txt, campaign FROM with_tiers
