-- Final units per order month and stock item of the order line stream: each line id once, known orders only.
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, l.stock_item_id, count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity FROM order_lines) l
JOIN sales_orders o ON o.order_id = l.order_id
GROUP BY 1, 2
