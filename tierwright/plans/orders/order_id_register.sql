SELECT delivery_id, marketCode, sourceOrderId, order_serial, marketCode || '-' || order_serial AS targetOrderId,
       orderGrandTotal
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY marketCode ORDER BY first_arrival) AS order_serial
    FROM (
        SELECT DISTINCT delivery_id, marketCode, sourceOrderId, orderGrandTotal,
               min((s.received_at, delivery_id)) OVER (PARTITION BY marketCode, sourceOrderId) AS first_arrival
        FROM {{mapped_deliveries}} JOIN shop_orders s USING (delivery_id)
    )
)
