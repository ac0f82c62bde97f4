WITH items AS (
    SELECT marketCode, orderCurrency, l.itemId, coalesce(sum(l.orderedLineAmount), 0)::DECIMAL(18, 2) AS net_amount,
           coalesce(sum(l.orderedQuantity), 0)::BIGINT AS units, count(DISTINCT sourceOrderId) AS order_count
    FROM (SELECT *, unnest(orderLines) AS l FROM {{current_orders}}) WHERE l.itemId <> '' GROUP BY ALL
)
SELECT marketCode, orderCurrency,
       row_number() OVER (PARTITION BY marketCode, orderCurrency ORDER BY net_amount DESC, itemId)::INT AS place,
       itemId, net_amount, units, order_count
FROM items QUALIFY place <= 20
