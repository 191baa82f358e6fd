-- Known customers who ordered the item named 'Ceramic mug (Yellow) el-217' (case and trailing spaces ignored).
SELECT customer_id, customer_name, phone_number
FROM customers
WHERE customer_id IN (
  SELECT o.customer_id
  FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
  WHERE l.stock_item_id = (SELECT stock_item_id FROM stock_items
                           WHERE lower(rtrim(stock_item_name)) = lower(rtrim('Ceramic mug (Yellow) el-217'))))
