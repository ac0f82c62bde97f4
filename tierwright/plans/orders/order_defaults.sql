SELECT delivery_id, orderStatus, orderType, orderVersion, orderChannel.channelName, orderChannel.channelCode,
       orderLines[1].unitOfMeasure AS unitOfMeasure, orderPriority
FROM {{mapped_deliveries}}
