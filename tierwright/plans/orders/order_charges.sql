SELECT delivery_id, c.chargeLineId, c.chargeType, c.chargeNetValue
FROM (SELECT delivery_id, unnest(chargeLines) AS c FROM {{mapped_deliveries}})
