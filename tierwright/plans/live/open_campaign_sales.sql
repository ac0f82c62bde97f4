SELECT dataset, accountnumber, currcamp AS campaign, open_invoices, open_sales FROM {{cycle_sales}}
