SELECT delivery_id, line_number, l.sourceOrderLineId, l.itemId, l.orderLineStatus, l.orderedQuantity,
       l.unitOfMeasure, unnest(l.linePricing), l.orderedLineAmount, l.deliveredLineAmount
FROM (
    SELECT delivery_id, generate_subscripts(orderLines, 1)::INT AS line_number, unnest(orderLines) AS l
    FROM {{mapped_deliveries}}
)
