WITH mapped AS {{dated_orders}}
SELECT marketCode, strftime(order_day, '%Y-%m') AS order_month, orderCurrency, parent_kind, taxType, taxRate,
       count(*) AS tax_count, coalesce(sum(taxValue), 0)::DECIMAL(18, 2) AS tax_amount,
       coalesce(sum(taxed), 0)::DECIMAL(18, 2) AS taxed_amount
FROM {{taxes_of_orders}} GROUP BY ALL
