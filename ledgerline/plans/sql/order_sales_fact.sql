-- One row per distinct order line of a known order, with names, ordered and picked amounts.
WITH l AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity, picked_quantity, unit_price FROM order_lines)
SELECT l.order_line_id, l.order_id, o.order_date, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       o.picking_completed_when IS NOT NULL AS order_is_picked, o.customer_id, c.customer_name, c.delivery_city_id,
       l.stock_item_id, s.stock_item_name, l.quantity, l.picked_quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_amount,
       CAST(l.picked_quantity * l.unit_price AS DECIMAL(29,2)) AS picked_amount
FROM l
JOIN sales_orders o ON o.order_id = l.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
