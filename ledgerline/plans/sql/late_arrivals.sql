-- Rows per fact table and whole days between business date and arrival date.
SELECT 'sales_orders' AS table_name, CAST(CAST(last_edited_when AS DATE) - order_date AS INTEGER) AS delay_days,
       count(*) AS rows
FROM sales_orders GROUP BY 2
UNION ALL
SELECT 'order_lines', CAST(CAST(l.last_edited_when AS DATE) - o.order_date AS INTEGER), count(*)
FROM (SELECT DISTINCT order_line_id, order_id, last_edited_when FROM order_lines) l
JOIN sales_orders o ON o.order_id = l.order_id GROUP BY 2
UNION ALL
SELECT 'invoices', CAST(CAST(last_edited_when AS DATE) - invoice_date AS INTEGER), count(*)
FROM invoices GROUP BY 2
UNION ALL
SELECT 'invoice_lines', CAST(CAST(l.last_edited_when AS DATE) - i.invoice_date AS INTEGER), count(*)
FROM (SELECT DISTINCT invoice_line_id, invoice_id, last_edited_when FROM invoice_lines) l
JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 2
UNION ALL
SELECT 'customer_transactions', CAST(CAST(last_edited_when AS DATE) - transaction_date AS INTEGER), count(*)
FROM (SELECT DISTINCT customer_transaction_id, transaction_date, last_edited_when FROM customer_transactions)
GROUP BY 2
