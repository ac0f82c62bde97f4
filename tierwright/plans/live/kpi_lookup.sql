SELECT dataset, accountnumber, cycle AS stored_value,
       coalesce(list_contains(codes, 'CURR_CYCL_ID_NR'), false) AS is_stored
FROM {{queued_accounts}}
