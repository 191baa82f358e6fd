-- Invoices since 2015-01-01 with totals and revenue accumulated through their month (self-join of months).
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
tot AS (SELECT invoice_id, sum(quantity * unit_price) AS invoice_total FROM il GROUP BY invoice_id),
inv AS (SELECT i.invoice_id, i.customer_id, i.invoice_date, last_day(i.invoice_date) AS m, t.invoice_total
        FROM invoices i JOIN tot t ON t.invoice_id = i.invoice_id
        WHERE i.invoice_date >= DATE '2015-01-01'),
mt AS (SELECT m, sum(invoice_total) AS month_total FROM inv GROUP BY m)
SELECT inv.invoice_id, c.customer_name, inv.invoice_date, CAST(inv.invoice_total AS DECIMAL(38,2)) AS invoice_total,
       CAST((SELECT sum(month_total) FROM mt WHERE mt.m <= inv.m) AS DECIMAL(38,2)) AS cumulative_total
FROM inv JOIN customers c ON c.customer_id = inv.customer_id
