WITH retried AS (
    SELECT *, reject_reason = 'bad_amount' AND NOT bad_count_or_rate AND len(list_filter(
               amounts, lambda a: NOT regexp_full_match(a, '-?[0-9]{1,9}(\.[0-9]+|,[0-9]{1,2})?'))) = 0 AS recovered
    FROM {{judged_deliveries}} WHERE reject_reason IS NOT NULL
)
SELECT delivery_id, reject_reason AS first_reason, if(recovered, NULL, reject_reason) AS final_reason,
       if(recovered, market_code || '-' || (d ->> 'id'), NULL) AS targetOrderId,
       if(recovered, replace(d ->> 'subtotal_price', ',', '.'), NULL)::DECIMAL(18, 2) AS orderSubtotalAmount,
       (orderSubtotalAmount + coalesce(list_sum(list_transform(
           shipping, lambda a: try_cast(replace(a, ',', '.') AS DECIMAL(18, 2)))), 0))::DECIMAL(18, 2)
           AS orderGrandTotal
FROM retried
