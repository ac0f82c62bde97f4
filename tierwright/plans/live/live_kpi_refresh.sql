WITH fresh AS {{refreshed_rows}}
SELECT kpi_snapshot.* FROM kpi_snapshot ANTI JOIN fresh USING (dataset, accountnumber, kpi_cd)
UNION ALL SELECT * FROM fresh
