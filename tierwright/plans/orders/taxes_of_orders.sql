-- The taxes of the orders in `mapped`, each with the amount it was levied on.
WITH parents AS (
    SELECT *, 'line' AS parent_kind, generate_subscripts(orderLines, 1)::INT AS parent_number,
           unnest(orderLines).orderedLineAmount AS taxed, unnest(orderLines).taxLines AS taxes
    FROM mapped
    UNION ALL
    SELECT *, 'charge', unnest(chargeLines).chargeLineId, unnest(chargeLines).chargeNetValue,
           unnest(chargeLines).taxLines
    FROM mapped
)
SELECT *, unnest(taxes, recursive := true) FROM parents
