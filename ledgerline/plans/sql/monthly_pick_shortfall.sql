-- Per order month of picked orders: lines, ordered and picked units, short lines and fill rate.
WITH l AS (SELECT DISTINCT order_line_id, order_id, quantity, picked_quantity FROM order_lines),
m AS (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, count(*) AS lines,
             sum(l.quantity) AS ordered_units, sum(l.picked_quantity) AS picked_units,
             count(*) FILTER (WHERE l.picked_quantity < l.quantity) AS short_lines
      FROM l JOIN sales_orders o ON o.order_id = l.order_id
      WHERE o.picking_completed_when IS NOT NULL
      GROUP BY 1)
SELECT month_start, lines, CAST(ordered_units AS BIGINT) AS ordered_units, CAST(picked_units AS BIGINT) AS picked_units,
       short_lines,
       CASE WHEN ordered_units > 0
            THEN CAST(round(CAST(picked_units AS DECIMAL(38,10)) / ordered_units, 4) AS DECIMAL(9,4)) END AS fill_rate
FROM m
ORDER BY month_start
