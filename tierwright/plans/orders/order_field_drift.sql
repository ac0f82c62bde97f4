WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY market_code, sent_month) AS delivery_count
    FROM (
        SELECT DISTINCT delivery_id, market_code, strftime(sent_at, '%Y-%m') AS sent_month, d
        FROM {{judged_deliveries}} WHERE reject_reason IS NULL
    )
)
SELECT market_code, sent_month, m.key AS member_name, count(*) AS present_count,
       count(*) FILTER (m.type = 'NULL') AS null_count, delivery_count,
       m.key IN ('id', 'name', 'currency', 'created_at', 'financial_status', 'gateway', 'subtotal_price',
                 'total_tax', 'customer', 'discount_codes', 'line_items', 'shipping_lines') AS mapped
FROM used, json_each(d) m GROUP BY ALL
