-- The three close rules run one after another, each storing its rows before the next one reads.
WITH sales_rows AS (SELECT *, 'QLFD_SLS_AMT' AS kpi_cd FROM {{qualified_sales_rule}}),
after_sales AS (WITH emitted AS (FROM sales_rows) FROM {{snapshot_after}}),
tier_rows AS (
    WITH kpi_snapshot AS (FROM after_sales) FROM sales_rows UNION ALL SELECT *, 'SEGMENT' FROM {{tier_rule}}
),
after_tiers AS (WITH emitted AS (FROM tier_rows) FROM {{snapshot_after}}),
all_rows AS (
    WITH kpi_snapshot AS (FROM after_tiers)
    FROM tier_rows UNION ALL SELECT *, 'FT_SGMT_LVL_CD' FROM {{first_time_rule}}
)
SELECT dataset, accountnumber, kpi_cd, campaign, kpi_value, kpi_log FROM all_rows
