SELECT DISTINCT ON (dataset, accountnumber, kpi_cd)
       dataset, accountnumber, kpi_cd, kpi_val_nr, kpi_val_txt, campaign, edit_id, edited_at
FROM (FROM kpi_snapshot UNION ALL BY NAME FROM {{usable_edits}})
ORDER BY edited_at DESC NULLS LAST, edit_id DESC
