SELECT delivery_id, orderSubtotalAmount, shipping_amount, orderGrandTotal FROM {{mapped_deliveries}}
