SELECT delivery_id, market_code, reject_reason, if(reject_reason IS NULL, d ->> 'id', NULL) AS sourceOrderId,
       if(reject_reason IS NULL, len(d -> '$.line_items[*]'), NULL)::INT AS line_count
FROM {{judged_deliveries}}
