WITH closing AS {{default_close}} SELECT dataset, accountnumber, loatoassign, is_due FROM {{closing_accounts}}
