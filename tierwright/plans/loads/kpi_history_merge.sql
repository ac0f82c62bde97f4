SELECT DISTINCT ON (dataset, accountnumber, kpi_cd, campaign)
       dataset, accountnumber, kpi_cd, campaign, kpi_value, kpi_log
FROM (
    FROM kpi_history UNION ALL BY NAME
    SELECT *, kpi_val_nr AS kpi_value FROM {{usable_edits}}
    WHERE kpi_cd IN ('QLFD_SLS_AMT', 'SEGMENT', 'FT_SGMT_LVL_CD')
)
ORDER BY edited_at DESC NULLS LAST, edit_id DESC
