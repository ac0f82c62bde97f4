WITH versions AS (
    SELECT marketCode, sourceOrderId, delivery_id,
           (row_number() OVER history)::INT AS version_number, lag(delivery_id) OVER history AS previous_id
    FROM (SELECT DISTINCT marketCode, sourceOrderId, sent_at, delivery_id FROM {{mapped_deliveries}})
    WINDOW history AS (PARTITION BY marketCode, sourceOrderId ORDER BY sent_at, delivery_id)
), items AS (
    SELECT delivery_id AS held_by, itemId, coalesce(sum(orderedQuantity), 0) AS quantity,
           coalesce(sum(orderedLineAmount), 0) AS amount
    FROM (SELECT DISTINCT * FROM {{order_lines}}) GROUP BY ALL
), mentioned AS (
    SELECT versions.*, itemId FROM versions JOIN items ON held_by = delivery_id
    UNION
    SELECT versions.*, itemId FROM versions JOIN items ON held_by = previous_id
)
SELECT marketCode, sourceOrderId, version_number, delivery_id, m.itemId,
       CASE WHEN was.held_by IS NULL THEN 'added' WHEN now.held_by IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       (coalesce(now.quantity, 0) - coalesce(was.quantity, 0))::BIGINT AS quantity_change,
       (coalesce(now.amount, 0) - coalesce(was.amount, 0))::DECIMAL(18, 2) AS amount_change
FROM mentioned m
LEFT JOIN items now ON now.held_by = delivery_id AND now.itemId IS NOT DISTINCT FROM m.itemId
LEFT JOIN items was ON was.held_by = previous_id AND was.itemId IS NOT DISTINCT FROM m.itemId
WHERE now.quantity IS DISTINCT FROM was.quantity OR now.amount IS DISTINCT FROM was.amount
