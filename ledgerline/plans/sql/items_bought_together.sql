-- Pairs of stock items held by the same orders, and their lift.
WITH b AS (SELECT DISTINCT order_id, stock_item_id FROM order_lines),
n AS (SELECT stock_item_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.stock_item_id AS item_a, y.stock_item_id AS item_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.stock_item_id < y.stock_item_id GROUP BY 1, 2)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, c.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_lines)
       / (CAST(a.orders AS DOUBLE) * c.orders) AS lift
FROM p JOIN n a ON a.stock_item_id = item_a JOIN n c ON c.stock_item_id = item_b
