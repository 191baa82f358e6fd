-- High-revenue months plus zero rows for months of 2013-01..2016-12 without any invoiced line.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
m AS (SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, CAST(month(i.invoice_date) AS INTEGER) AS month,
             sum(il.quantity * il.unit_price) AS revenue
      FROM il JOIN invoices i ON i.invoice_id = il.invoice_id GROUP BY 1, 2),
r AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
      FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) AS t(d))
SELECT year, month, CAST(revenue AS DECIMAL(38,2)) AS revenue FROM m WHERE revenue > 4600000
UNION ALL
SELECT r.year, r.month, CAST(0 AS DECIMAL(38,2)) FROM r
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.year = r.year AND m.month = r.month)
ORDER BY year, month
