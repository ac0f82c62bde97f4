SELECT dataset, accountnumber,
       if(cycle >= 5, NULL,
          if(loatoassign >= 3 AND loatoassign + a.place <= 6, a.month + 4, if(cycle = 1, 4, cycle - 1))
       )::DECIMAL(18, 2) AS kpi_val_nr,
       NULL::VARCHAR AS kpi_val_txt, currcamp AS campaign
FROM {{queued_accounts}} LEFT JOIN {{valid_campaigns}} a ON a.campaign = purpose
