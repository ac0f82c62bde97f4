SELECT dataset, accountnumber, closed_sales FROM {{cycle_sales}}
