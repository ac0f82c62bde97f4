SELECT delivery_id, generate_subscripts(channelSpecificData, 1)::INT AS entry_number,
       unnest(channelSpecificData, recursive := true)
FROM {{mapped_deliveries}}
