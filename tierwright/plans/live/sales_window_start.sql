SELECT dataset, accountnumber, window_start, lastcampend FROM {{cycle_sales}}
