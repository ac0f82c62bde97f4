SELECT dataset, nullif(ltrim(s.accountnumber, ' '), '') AS accountnumber, s.accountnumber AS ledger_number,
       campaign, awardsales
FROM campaign_sales s
