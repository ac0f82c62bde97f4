-- Every delivery with its document, its numbers as text and its verdict.
WITH documents AS (
    SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS doc FROM shop_orders
), opened AS (SELECT *, doc -> 'detail' AS d FROM documents), inspected AS (
    SELECT *,
           [json_type(d), json_type(d, '$.customer')] || json_type(d, '$.discount_codes[*]')
               || json_type(d, '$.line_items[*]') || json_type(d, '$.line_items[*].tax_lines[*]')
               || json_type(d, '$.line_items[*].price_set')
               || json_type(d, '$.line_items[*].price_set.presentment_money')
               || json_type(d, '$.line_items[*].total_discount_set')
               || json_type(d, '$.line_items[*].total_discount_set.shop_money')
               || json_type(d, '$.shipping_lines[*]') || json_type(d, '$.shipping_lines[*].tax_lines[*]')
               || json_type(d, '$.shipping_lines[*].price_set')
               || json_type(d, '$.shipping_lines[*].price_set.presentment_money') AS object_kinds,
           json_type(d, ['$.discount_codes', '$.line_items', '$.shipping_lines'])
               || json_type(d, '$.line_items[*].tax_lines')
               || json_type(d, '$.shipping_lines[*].tax_lines') AS array_kinds,
           (d ->> '$.shipping_lines[*].price_set.presentment_money.amount') AS shipping,
           (d ->> ['$.subtotal_price', '$.total_tax']) || shipping
               || (d ->> '$.line_items[*].price_set.presentment_money.amount')
               || (d ->> '$.line_items[*].total_discount_set.shop_money.amount')
               || (d ->> '$.line_items[*].tax_lines[*].price')
               || (d ->> '$.shipping_lines[*].tax_lines[*].price') AS amounts,
           (d ->> '$.line_items[*].tax_lines[*].rate') || (d ->> '$.shipping_lines[*].tax_lines[*].rate') AS rates,
           (d ->> '$.line_items[*].quantity') AS quantities
    FROM opened
)
SELECT *,
       len(list_filter(rates, lambda r: NOT regexp_full_match(r, '-?[0-9]{1,3}(\.[0-9]+)?')))
           + len(list_filter(quantities, lambda q: NOT regexp_full_match(q, '-?[0-9]{1,6}'))) > 0 AS bad_count_or_rate,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR NOT list_has_all(['OBJECT', 'NULL'], object_kinds)
                 OR NOT list_has_all(['ARRAY', 'NULL'], array_kinds) THEN 'malformed'
            WHEN coalesce(d ->> 'id', '') = '' THEN 'no_id'
            WHEN bad_count_or_rate
                 OR len(list_filter(amounts, lambda a: NOT regexp_full_match(a, '-?[0-9]{1,9}(\.[0-9]+)?'))) > 0
                THEN 'bad_amount' END AS reject_reason
FROM inspected
