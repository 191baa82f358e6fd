-- Identifier values on two or more rows, with the number of distinct whole rows.
SELECT 'stock_items' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT stock_item_id AS k, count(*) AS n FROM stock_items GROUP BY stock_item_id HAVING count(*) > 1) a
JOIN (SELECT stock_item_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM stock_items) GROUP BY stock_item_id) b ON b.k = a.k
UNION ALL
SELECT 'people' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT person_id AS k, count(*) AS n FROM people GROUP BY person_id HAVING count(*) > 1) a
JOIN (SELECT person_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM people) GROUP BY person_id) b ON b.k = a.k
UNION ALL
SELECT 'delivery_methods' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT delivery_method_id AS k, count(*) AS n FROM delivery_methods GROUP BY delivery_method_id HAVING count(*) > 1) a
JOIN (SELECT delivery_method_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM delivery_methods) GROUP BY delivery_method_id) b ON b.k = a.k
UNION ALL
SELECT 'cities' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT city_id AS k, count(*) AS n FROM cities GROUP BY city_id HAVING count(*) > 1) a
JOIN (SELECT city_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM cities) GROUP BY city_id) b ON b.k = a.k
UNION ALL
SELECT 'suppliers' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT supplier_id AS k, count(*) AS n FROM suppliers GROUP BY supplier_id HAVING count(*) > 1) a
JOIN (SELECT supplier_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM suppliers) GROUP BY supplier_id) b ON b.k = a.k
UNION ALL
SELECT 'customers' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT customer_id AS k, count(*) AS n FROM customers GROUP BY customer_id HAVING count(*) > 1) a
JOIN (SELECT customer_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id) b ON b.k = a.k
UNION ALL
SELECT 'sales_orders' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT order_id AS k, count(*) AS n FROM sales_orders GROUP BY order_id HAVING count(*) > 1) a
JOIN (SELECT order_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM sales_orders) GROUP BY order_id) b ON b.k = a.k
UNION ALL
SELECT 'order_lines' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT order_line_id AS k, count(*) AS n FROM order_lines GROUP BY order_line_id HAVING count(*) > 1) a
JOIN (SELECT order_line_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_line_id) b ON b.k = a.k
UNION ALL
SELECT 'invoices' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT invoice_id AS k, count(*) AS n FROM invoices GROUP BY invoice_id HAVING count(*) > 1) a
JOIN (SELECT invoice_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM invoices) GROUP BY invoice_id) b ON b.k = a.k
UNION ALL
SELECT 'invoice_lines' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT invoice_line_id AS k, count(*) AS n FROM invoice_lines GROUP BY invoice_line_id HAVING count(*) > 1) a
JOIN (SELECT invoice_line_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY invoice_line_id) b ON b.k = a.k
UNION ALL
SELECT 'customer_transactions' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT customer_transaction_id AS k, count(*) AS n FROM customer_transactions GROUP BY customer_transaction_id HAVING count(*) > 1) a
JOIN (SELECT customer_transaction_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM customer_transactions) GROUP BY customer_transaction_id) b ON b.k = a.k
UNION ALL
SELECT 'purchase_orders' AS table_name, a.k AS key_value, a.n AS n_rows, b.v AS n_versions
FROM (SELECT purchase_order_id AS k, count(*) AS n FROM purchase_orders GROUP BY purchase_order_id HAVING count(*) > 1) a
JOIN (SELECT purchase_order_id AS k, count(*) AS v FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY purchase_order_id) b ON b.k = a.k
