SELECT marketCode, sourceOrderId, delivery_id, sent_at, customerAccount, paymentStatus, orderGrandTotal,
       len(orderLines)::INT AS line_count
FROM {{current_orders}}
