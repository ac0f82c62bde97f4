SELECT * EXCLUDE (orderChannel, orderLines, chargeLines, channelSpecificData), unnest(orderChannel)
FROM {{order_canonical}}
