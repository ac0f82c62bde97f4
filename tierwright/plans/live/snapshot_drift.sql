SELECT dataset, accountnumber, kpi_cd, if(s.kpi_cd IS NULL, 'missing', 'changed') AS kind,
       s.kpi_val_nr AS old_nr, s.kpi_val_txt AS old_txt, f.kpi_val_nr AS new_nr, f.kpi_val_txt AS new_txt
FROM {{refreshed_rows}} f LEFT JOIN kpi_snapshot s USING (dataset, accountnumber, kpi_cd)
WHERE kind = 'missing' OR old_nr IS DISTINCT FROM new_nr OR old_txt IS DISTINCT FROM new_txt
