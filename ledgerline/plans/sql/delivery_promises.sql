-- Waiting order lines with the date by which incoming purchases cover them, first come first served.
WITH today AS (SELECT max(order_date) AS day FROM sales_orders),
w AS (SELECT *, sum(waiting_units) OVER (PARTITION BY stock_item_id ORDER BY order_date, order_line_id ROWS UNBOUNDED PRECEDING) AS upto
      FROM (SELECT DISTINCT l.order_line_id, l.order_id, l.stock_item_id, l.quantity - l.picked_quantity AS waiting_units, o.order_date
            FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
            WHERE o.picking_completed_when IS NULL AND l.quantity > l.picked_quantity)),
b AS (SELECT stock_item_id, day, sum(sum(units)) OVER (PARTITION BY stock_item_id ORDER BY day) AS upto
      FROM (SELECT DISTINCT l.purchase_order_line_id, l.stock_item_id, p.expected_delivery_date AS day, l.ordered_quantity - l.received_quantity AS units
            FROM purchase_order_lines l JOIN purchase_orders p ON p.purchase_order_id = l.purchase_order_id, today
            WHERE NOT l.is_line_finalized AND l.ordered_quantity > l.received_quantity AND p.expected_delivery_date >= today.day)
      GROUP BY stock_item_id, day)
SELECT w.order_line_id, w.order_id, w.stock_item_id, w.waiting_units,
       (SELECT min(b.day) FROM b WHERE b.stock_item_id = w.stock_item_id AND b.upto >= w.upto) AS promised_date
FROM w
