-- Invoices since 2015-01-01 of known customers with a month-level running total (window with peers).
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
tot AS (SELECT invoice_id, sum(quantity * unit_price) AS invoice_total FROM il GROUP BY invoice_id),
inv AS (SELECT i.invoice_id, c.customer_name, i.invoice_date, last_day(i.invoice_date) AS m, t.invoice_total
        FROM invoices i
        JOIN tot t ON t.invoice_id = i.invoice_id
        JOIN customers c ON c.customer_id = i.customer_id
        WHERE i.invoice_date >= DATE '2015-01-01')
SELECT invoice_id, customer_name, invoice_date, CAST(invoice_total AS DECIMAL(38,2)) AS invoice_total,
       CAST(sum(invoice_total) OVER (ORDER BY m) AS DECIMAL(38,2)) AS cumulative_total
FROM inv
