-- Frequent sets are grown one item at a time, each carrying the baskets that contain it.
WITH RECURSIVE contents AS (
    SELECT DISTINCT * FROM (SELECT delivery_id AS basket, unnest(orderLines).itemId AS item FROM {{current_orders}})
    WHERE item <> ''
), size AS (SELECT count(DISTINCT basket) AS total FROM contents), frequent AS (
    SELECT [item] AS item_ids, list(basket) AS baskets FROM contents
    GROUP BY item HAVING count(*) >= 3 AND count(*) * 200 >= (FROM size)
    UNION ALL
    SELECT list_append(item_ids, item), list(basket)
    FROM (SELECT item_ids, unnest(baskets) AS basket FROM frequent) JOIN contents USING (basket)
    WHERE item > item_ids[-1]
    GROUP BY item_ids, item HAVING count(*) >= 3 AND count(*) * 200 >= (FROM size)
)
SELECT item_ids, len(baskets) AS basket_count, len(baskets) / (FROM size) AS support
FROM frequent WHERE len(item_ids) > 1
