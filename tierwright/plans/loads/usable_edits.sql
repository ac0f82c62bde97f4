SELECT * REPLACE (ltrim(accountnumber, ' ') AS accountnumber)
FROM kpi_edits SEMI JOIN {{valid_campaigns}} USING (campaign)
WHERE ltrim(accountnumber, ' ') <> '' AND kpi_cd IS NOT NULL
