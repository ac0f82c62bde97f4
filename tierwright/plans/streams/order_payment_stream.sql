WITH versions AS (
    SELECT *, min(sent_at) FILTER (paymentStatus IN ('pending', 'authorized'))
                  OVER (PARTITION BY marketCode, sourceOrderId) AS opened_at
    FROM {{mapped_deliveries}}
)
SELECT marketCode, sourceOrderId, opened_at,
       min(sent_at) FILTER (paymentStatus = 'paid' AND sent_at >= opened_at) AS paid_at,
       date_sub('second', opened_at, paid_at) AS seconds_to_pay,
       if(paid_at IS NULL, if(opened_at < TIMESTAMP '2023-01-14', 'overdue', 'waiting'),
          if(paid_at > opened_at + INTERVAL 1 DAY, 'late', 'on_time')) AS outcome
FROM versions WHERE opened_at IS NOT NULL GROUP BY marketCode, sourceOrderId, opened_at
