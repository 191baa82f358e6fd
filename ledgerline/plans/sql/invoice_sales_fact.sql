-- One row per distinct invoice line of a known invoice, with names and line amount.
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines)
SELECT l.invoice_line_id, l.invoice_id, i.invoice_date, CAST(date_trunc('month', i.invoice_date) AS DATE) AS invoice_month,
       i.customer_id, c.customer_name, i.salesperson_person_id, l.stock_item_id, s.stock_item_name,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(29,2)) AS line_amount
FROM l
JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN customers c ON c.customer_id = i.customer_id
LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
