WITH mapped AS {{mapped_deliveries}}
SELECT delivery_id, parent_kind, parent_number, taxLineId, taxType, taxValue, taxRate FROM {{taxes_of_orders}}
