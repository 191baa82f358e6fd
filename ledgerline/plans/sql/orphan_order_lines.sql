-- Distinct order lines whose order or stock item is unknown.
WITH l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id FROM order_lines)
SELECT l.order_line_id, l.order_id, l.stock_item_id,
       CASE WHEN o.order_id IS NULL AND s.stock_item_id IS NULL THEN 'unknown_order_and_item'
            WHEN o.order_id IS NULL THEN 'unknown_order'
            ELSE 'unknown_item' END AS reason
FROM l
LEFT JOIN sales_orders o ON o.order_id = l.order_id
LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE o.order_id IS NULL OR s.stock_item_id IS NULL
