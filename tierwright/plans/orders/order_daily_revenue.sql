SELECT marketCode, order_day, orderCurrency, paymentStatus, count(*) AS order_count,
       count(*) FILTER (orderPriority = 'HIGH') AS high_priority_count,
       count(DISTINCT customerAccount) AS customer_count, sum(shipping_amount)::DECIMAL(18, 2) AS shipping_amount,
       coalesce(sum(orderGrandTotal), 0)::DECIMAL(18, 2) AS grand_total
FROM {{dated_orders}} GROUP BY ALL
