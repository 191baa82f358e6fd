-- Each chain of backorders from an order that no other names to the last one.
WITH RECURSIVE l AS (SELECT o.order_id, n.order_id AS successor FROM sales_orders o JOIN sales_orders n ON n.order_id = o.backorder_order_id),
c AS (SELECT order_id AS first_order_id, successor AS here, [order_id, successor] AS chain FROM l
      WHERE order_id <> successor AND order_id NOT IN (SELECT successor FROM l WHERE order_id <> successor)
      UNION ALL SELECT c.first_order_id, l.successor, list_append(c.chain, l.successor) FROM c JOIN l ON l.order_id = c.here
      WHERE NOT list_contains(c.chain, l.successor)),
e AS (SELECT first_order_id, arg_max(here, len(chain)) AS last_order_id, CAST(max(len(chain)) AS BIGINT) AS orders FROM c GROUP BY 1)
SELECT e.first_order_id, e.last_order_id, e.orders, f.order_date AS first_order_date, z.order_date AS last_order_date, z.picking_completed_when AS picked_when
FROM e JOIN sales_orders f ON f.order_id = e.first_order_id JOIN sales_orders z ON z.order_id = e.last_order_id
