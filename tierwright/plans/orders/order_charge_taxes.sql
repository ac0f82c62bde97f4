SELECT delivery_id, parent_number AS charge_number, taxLineId, taxType, taxValue, taxRate
FROM {{order_taxes}} WHERE parent_kind = 'charge'
