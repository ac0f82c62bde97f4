SELECT * EXCLUDE (sourceOrderLineId, itemId, orderLineStatus, unitOfMeasure) FROM {{order_lines}}
