-- Rows read and distinct rows kept per table.
SELECT 'stock_items' AS table_name, (SELECT count(*) FROM stock_items) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_items)) AS rows_kept
UNION ALL
SELECT 'people' AS table_name, (SELECT count(*) FROM people) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM people)) AS rows_kept
UNION ALL
SELECT 'delivery_methods' AS table_name, (SELECT count(*) FROM delivery_methods) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_methods)) AS rows_kept
UNION ALL
SELECT 'cities' AS table_name, (SELECT count(*) FROM cities) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM cities)) AS rows_kept
UNION ALL
SELECT 'suppliers' AS table_name, (SELECT count(*) FROM suppliers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)) AS rows_kept
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_kept
UNION ALL
SELECT 'sales_orders' AS table_name, (SELECT count(*) FROM sales_orders) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS rows_kept
UNION ALL
SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS rows_kept
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)) AS rows_kept
UNION ALL
SELECT 'invoice_lines' AS table_name, (SELECT count(*) FROM invoice_lines) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS rows_kept
UNION ALL
SELECT 'customer_transactions' AS table_name, (SELECT count(*) FROM customer_transactions) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_transactions)) AS rows_kept
UNION ALL
SELECT 'purchase_orders' AS table_name, (SELECT count(*) FROM purchase_orders) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS rows_kept
