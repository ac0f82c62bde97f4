SELECT * FROM {{order_canonical}}
