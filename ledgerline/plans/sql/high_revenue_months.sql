-- (year, month) with invoiced revenue above 4600000.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines)
SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, CAST(month(i.invoice_date) AS INTEGER) AS month,
       CAST(sum(il.quantity * il.unit_price) AS DECIMAL(38,2)) AS revenue
FROM il JOIN invoices i ON i.invoice_id = il.invoice_id
GROUP BY 1, 2
HAVING sum(il.quantity * il.unit_price) > 4600000
ORDER BY year
