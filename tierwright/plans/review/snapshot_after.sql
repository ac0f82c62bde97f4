-- The snapshot with the review rows `emitted` stored in it.
SELECT kpi_snapshot.* FROM kpi_snapshot ANTI JOIN emitted USING (dataset, accountnumber, kpi_cd)
UNION ALL SELECT dataset, accountnumber, kpi_cd, kpi_value, NULL, campaign FROM emitted
