WITH closing AS {{default_close}}
SELECT dataset, accountnumber, prior_notes['QLFD_SLS_AMT'] AS prior_qualified_sales_note,
       prior_notes['SEGMENT'] AS prior_official_tier_note
FROM {{closing_accounts}}
