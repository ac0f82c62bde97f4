SELECT delivery_id, generate_series(1, len(chargeLines))::INT[] AS charge_ids,
       flatten(list_transform(orderLines, lambda l: generate_series(1, len(l.taxLines))))::INT[] AS line_tax_ids,
       flatten(list_transform(chargeLines, lambda c: generate_series(1, len(c.taxLines))))::INT[] AS charge_tax_ids
FROM {{mapped_deliveries}}
