SELECT * EXCLUDE (marketCode, sent_at, d, shipping_amount, orderPriority) FROM {{mapped_deliveries}}
