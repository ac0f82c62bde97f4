WITH closing AS {{default_close}}
SELECT dataset, accountnumber, cycle AS current_cycle, last_cycle AS previous_cycle
FROM {{closing_accounts}} WHERE list_has_all(codes, ['CURR_CYCL_ID_NR', 'PRV_CYCL_ID_NR'])
