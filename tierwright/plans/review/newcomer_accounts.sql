SELECT dataset, accountnumber, currcamp, loatoassign FROM {{queued_accounts}} WHERE cycle >= 5
