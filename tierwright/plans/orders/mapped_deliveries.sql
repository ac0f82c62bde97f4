-- Every accepted delivery with its canonical order.
WITH accepted AS MATERIALIZED (FROM {{judged_deliveries}} WHERE reject_reason IS NULL), priced AS (
    SELECT *, list_transform(json_extract(d, '$.line_items[*]'), lambda item: {
               'item': item,
               'units': (item ->> 'quantity')::INT,
               'price': (item ->> '$.price_set.presentment_money.amount')::DECIMAL(18, 2),
               'cents': (((item ->> 'quantity')::INT * (item ->> '$.price_set.presentment_money.amount')::DECIMAL(24, 2)
                   - coalesce((item ->> '$.total_discount_set.shop_money.amount')::DECIMAL(18, 2), 0)) * 100)::BIGINT
           }) AS items,
           coalesce(list_sum(shipping::DECIMAL(18, 2)[]), 0)::DECIMAL(18, 2) AS shipping_amount,
           if(list_bool_or(list_transform(json_extract_string(d, '$.shipping_lines[*].title'),
               lambda title: lower(title) LIKE '%next day%' OR lower(title) LIKE '%express%')), 'HIGH', 'NORMAL')
               AS orderPriority
    FROM accepted
)
SELECT delivery_id, market_code AS marketCode, sent_at, d, shipping_amount, orderPriority,
       market_code || '-' || (d ->> 'id') AS targetOrderId, d ->> 'id' AS sourceOrderId,
       d ->> 'name' AS orderNumber, d ->> 'currency' AS orderCurrency, d ->> 'created_at' AS createdDateTime,
       d ->> '$.customer.id' AS customerAccount, d ->> 'financial_status' AS paymentStatus,
       d ->> 'gateway' AS paymentMethod, 'new' AS orderStatus, 'standard' AS orderType, '1' AS orderVersion,
       (d ->> 'subtotal_price')::DECIMAL(18, 2) AS orderSubtotalAmount,
       (d ->> 'total_tax')::DECIMAL(18, 2) AS orderTaxAmount,
       (orderSubtotalAmount + shipping_amount)::DECIMAL(18, 2) AS orderGrandTotal,
       {'marketCode': market_code, 'channelName': 'Shopify', 'channelCode': 'SHP'} AS orderChannel,
       list_transform(items, lambda l: {
           'sourceOrderLineId': l.item ->> 'id', 'itemId': l.item ->> 'sku',
           'orderLineStatus': l.item ->> 'fulfillment_status', 'orderedQuantity': l.units, 'unitOfMeasure': 'EA',
           'linePricing': {
               'regularNetPrice': l.price,
               'offerNetPrice': (sign(l.cents) * sign(l.units)
                   * ((2 * abs(l.cents) + abs(l.units)) // nullif(2 * abs(l.units), 0)) * 0.01)::DECIMAL(18, 2)},
           'orderedLineAmount': (l.cents * 0.01)::DECIMAL(18, 2),
           'deliveredLineAmount': (l.cents * 0.01)::DECIMAL(18, 2),
           'taxLines': list_transform(json_extract(l.item, '$.tax_lines[*]'), lambda tax, i: {
               'taxLineId': i::INT, 'taxType': tax ->> 'title', 'taxValue': (tax ->> 'price')::DECIMAL(18, 2),
               'taxRate': (tax ->> 'rate')::DECIMAL(9, 6)})
       }) AS orderLines,
       list_transform(json_extract(d, '$.shipping_lines[*]'), lambda charge, n: {
           'chargeLineId': n::INT, 'chargeType': charge ->> 'title',
           'chargeNetValue': (charge ->> '$.price_set.presentment_money.amount')::DECIMAL(18, 2),
           'taxLines': list_transform(json_extract(charge, '$.tax_lines[*]'), lambda tax, i: {
               'taxLineId': i::INT, 'taxType': tax ->> 'title', 'taxValue': (tax ->> 'price')::DECIMAL(18, 2),
               'taxRate': (tax ->> 'rate')::DECIMAL(9, 6)})
       }) AS chargeLines,
       [{'propertyKey': 'orderPriority', 'propertyValue': orderPriority}]
           || list_transform(json_extract(d, '$.discount_codes[*]'),
                             lambda entry: {'propertyKey': 'discountCode', 'propertyValue': entry ->> 'code'})
           AS channelSpecificData
FROM priced
