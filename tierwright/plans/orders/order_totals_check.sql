WITH mapped AS {{current_orders}}
SELECT marketCode, sourceOrderId,
       coalesce(list_sum(list_transform(orderLines, lambda l: l.orderedLineAmount)), 0)::DECIMAL(18, 2) AS lines_total,
       coalesce(levied, 0)::DECIMAL(18, 2) AS taxes_total,
       (orderSubtotalAmount - lines_total)::DECIMAL(18, 2) AS subtotal_difference,
       (orderTaxAmount - taxes_total)::DECIMAL(18, 2) AS tax_difference
FROM mapped
LEFT JOIN (SELECT delivery_id, sum(taxValue) AS levied FROM {{taxes_of_orders}} GROUP BY ALL) USING (delivery_id)
WHERE subtotal_difference IS DISTINCT FROM 0 OR tax_difference IS DISTINCT FROM 0
