SELECT delivery_id, sourceOrderId, marketCode, targetOrderId FROM {{mapped_deliveries}}
