-- Sales orders with no order line.
SELECT order_id, customer_id, order_date
FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
