SELECT dataset, accountnumber, mailplan, (removalreason = 0) IS TRUE AS active, (cycle >= 5) IS TRUE AS newcomer,
       (loatoassign = 3) IS TRUE AS due_mid_quarter, (loatoassign >= 3) IS TRUE AS due_quarter_end,
       list_has_all(codes, ['CURR_CYCL_ID_NR', 'PRV_CYCL_ID_NR']) IS TRUE AS has_cycle_rows
FROM {{placed_accounts}} LEFT JOIN {{stored_values}} USING (dataset, accountnumber)
WHERE status = 0 AND mailplan IS NOT NULL
