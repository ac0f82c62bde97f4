WITH uses AS (
    SELECT marketCode, orderCurrency, customerAccount, orderGrandTotal,
           list_sum((d ->> '$.line_items[*].total_discount_set.shop_money.amount')::DECIMAL(18, 2)[]) AS discount,
           unnest(list_distinct(d ->> '$.discount_codes[*].code')) AS code
    FROM {{current_orders}}
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY marketCode, orderCurrency, code, customerAccount) AS by_customer
    FROM uses WHERE code <> ''
)
SELECT marketCode, orderCurrency, code, count(*) AS order_count, count(DISTINCT customerAccount) AS customer_count,
       count(DISTINCT customerAccount) FILTER (by_customer > 1) AS repeat_customers,
       coalesce(sum(discount), 0)::DECIMAL(18, 2) AS discount_amount,
       coalesce(sum(orderGrandTotal), 0)::DECIMAL(18, 2) AS grand_total
FROM counted GROUP BY ALL
