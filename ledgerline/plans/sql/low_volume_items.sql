-- (year, month, item name) groups with fewer than 50 units invoiced.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines)
SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, CAST(month(i.invoice_date) AS INTEGER) AS month,
       s.stock_item_name, CAST(sum(il.quantity * il.unit_price) AS DECIMAL(38,2)) AS revenue,
       min(i.invoice_date) AS first_sale_date, CAST(sum(il.quantity) AS BIGINT) AS units
FROM il
JOIN invoices i ON i.invoice_id = il.invoice_id
JOIN stock_items s ON s.stock_item_id = il.stock_item_id
GROUP BY 1, 2, 3
HAVING sum(il.quantity) < 50
