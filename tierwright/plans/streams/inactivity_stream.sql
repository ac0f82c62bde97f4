SELECT dataset, accountnumber, max(invoicedate) AS last_purchase,
       last_purchase::DATE + days + if(last_purchase::TIME > TIME '00:00:01', 1, 0) AS dormant_from,
       (dormant_from <= DATE '2023-01-15') IS TRUE AS dormant
FROM {{dated_purchases}} LEFT JOIN {{inactivity_limits}} USING (dataset) GROUP BY dataset, accountnumber, days
