-- Orders, invoices, payments and purchases of every month.
WITH o AS (SELECT order_id, sum(quantity * unit_price) AS value FROM (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines) GROUP BY 1),
i AS (SELECT invoice_id, sum(quantity * unit_price) AS value FROM (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines) GROUP BY 1),
p AS (SELECT purchase_order_id, sum(ordered_quantity * unit_price) AS value
      FROM (SELECT DISTINCT purchase_order_line_id, purchase_order_id, ordered_quantity, unit_price FROM purchase_order_lines) GROUP BY 1),
every AS (
    SELECT order_date AS day, 1 AS a, value AS av, 0 AS b, NULL AS bv, NULL AS c, 0 AS d, NULL AS dv FROM sales_orders LEFT JOIN o USING (order_id)
    UNION ALL SELECT invoice_date, 0, NULL, 1, value, NULL, 0, NULL FROM invoices JOIN i USING (invoice_id)
    UNION ALL SELECT transaction_date, 0, NULL, 0, NULL, -transaction_amount, 0, NULL
              FROM (SELECT DISTINCT customer_transaction_id, transaction_date, transaction_amount FROM customer_transactions WHERE transaction_type_id = 3)
    UNION ALL SELECT order_date, 0, NULL, 0, NULL, NULL, 1, value FROM purchase_orders LEFT JOIN p USING (purchase_order_id))
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(sum(a) AS BIGINT) AS orders, CAST(coalesce(sum(av), 0) AS DECIMAL(38,2)) AS order_value,
       CAST(sum(b) AS BIGINT) AS invoices, CAST(coalesce(sum(bv), 0) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(sum(c), 0) AS DECIMAL(38,2)) AS payments,
       CAST(sum(d) AS BIGINT) AS purchase_orders, CAST(coalesce(sum(dv), 0) AS DECIMAL(38,2)) AS purchase_value
FROM every GROUP BY 1
