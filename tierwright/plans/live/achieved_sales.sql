SELECT dataset, accountnumber, (closed_sales + open_sales)::DECIMAL(18, 2) AS kpi_val_nr,
       NULL::VARCHAR AS kpi_val_txt, currcamp AS campaign
FROM {{cycle_sales}}
