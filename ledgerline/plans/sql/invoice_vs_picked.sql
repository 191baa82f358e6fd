-- Invoices above 27000 with salesperson, total and picked value of their picked order.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
tot AS (SELECT invoice_id, sum(quantity * unit_price) AS invoice_total FROM il GROUP BY invoice_id),
ol AS (SELECT DISTINCT order_line_id, order_id, picked_quantity, unit_price FROM order_lines),
pk AS (
  SELECT ol.order_id, sum(ol.picked_quantity * ol.unit_price) AS picked_total
  FROM ol JOIN sales_orders so ON so.order_id = ol.order_id
  WHERE so.picking_completed_when IS NOT NULL
  GROUP BY ol.order_id
)
SELECT i.invoice_id, i.invoice_date, p.full_name AS salesperson_name,
       CAST(t.invoice_total AS DECIMAL(38,2)) AS invoice_total, CAST(pk.picked_total AS DECIMAL(38,2)) AS picked_total
FROM invoices i
JOIN tot t ON t.invoice_id = i.invoice_id
LEFT JOIN people p ON p.person_id = i.salesperson_person_id
LEFT JOIN pk ON pk.order_id = i.order_id
WHERE t.invoice_total > 27000
ORDER BY t.invoice_total DESC, i.invoice_id
