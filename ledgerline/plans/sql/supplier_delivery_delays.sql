-- Per supplier: unfinalized purchase orders expected before the newest purchase order date.
WITH d AS (SELECT max(order_date) AS day FROM purchase_orders),
o AS (SELECT p.supplier_id, count(*) AS overdue_orders, min(p.expected_delivery_date) AS oldest_expected_date
      FROM purchase_orders p, d
      WHERE NOT p.is_order_finalized AND p.expected_delivery_date < d.day
      GROUP BY p.supplier_id)
SELECT o.supplier_id, s.supplier_name, o.overdue_orders, o.oldest_expected_date,
       CAST((SELECT day FROM d) - o.oldest_expected_date AS INTEGER) AS max_days_overdue
FROM o LEFT JOIN suppliers s ON s.supplier_id = o.supplier_id
ORDER BY o.overdue_orders DESC, o.supplier_id
