SELECT delivery_id, parent_number AS line_number, taxLineId, taxType, taxValue, taxRate
FROM {{order_taxes}} WHERE parent_kind = 'line'
