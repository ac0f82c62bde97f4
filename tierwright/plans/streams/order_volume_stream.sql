SELECT market_code, date_trunc('hour', sent_at) AS hour_start, count(*) AS delivery_count,
       count(*) FILTER (orderPriority IS NULL) AS reject_count,
       count(*) FILTER (orderPriority = 'HIGH') AS high_priority_count,
       count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM shop_orders LEFT JOIN {{order_priority}} USING (delivery_id)) GROUP BY ALL
