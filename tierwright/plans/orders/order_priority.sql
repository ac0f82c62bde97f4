SELECT delivery_id, orderPriority FROM {{mapped_deliveries}}
