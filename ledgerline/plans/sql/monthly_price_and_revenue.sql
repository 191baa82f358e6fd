-- Per year and month: exact mean invoiced unit price and revenue, each line once.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines)
SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, CAST(month(i.invoice_date) AS INTEGER) AS month,
       CASE WHEN count(unit_price) > 0 THEN CAST(CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) * 10000 + count(unit_price)) // (2 * count(unit_price)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(22,6)) END AS avg_unit_price,
       CAST(sum(il.quantity * il.unit_price) AS DECIMAL(38,2)) AS revenue
FROM il JOIN invoices i ON i.invoice_id = il.invoice_id
GROUP BY 1, 2
ORDER BY 1, 2
