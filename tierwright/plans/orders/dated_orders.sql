-- Current orders with the day on which they were placed, if it can be read.
SELECT *, if(regexp_matches(createdDateTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'),
             try_cast(createdDateTime[:10] AS DATE), NULL) AS order_day
FROM {{current_orders}}
