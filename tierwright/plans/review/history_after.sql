-- The history with the review rows `emitted` stored in it.
SELECT kpi_history.* FROM kpi_history ANTI JOIN emitted USING (dataset, accountnumber, kpi_cd, campaign)
UNION ALL BY NAME SELECT * FROM emitted WHERE campaign IS NOT NULL
