-- Each known customer's latest order (ties: larger id) with its distinct line count and value.
WITH o AS (SELECT so.*, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
           FROM sales_orders so WHERE customer_id IN (SELECT customer_id FROM customers)),
ol AS (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines)
SELECT c.customer_id, c.customer_name, o.order_id, o.order_date, count(ol.order_line_id) AS lines,
       CAST(sum(ol.quantity * ol.unit_price) AS DECIMAL(38,2)) AS order_value
FROM o JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN ol ON ol.order_id = o.order_id
WHERE o.rn = 1
GROUP BY 1, 2, 3, 4
