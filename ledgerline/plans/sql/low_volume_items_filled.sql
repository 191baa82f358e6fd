-- Low-volume rows plus one empty row per month of 2013-01..2016-12 with no sales row at all.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines),
g AS (
  SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, CAST(month(i.invoice_date) AS INTEGER) AS month,
         s.stock_item_name, CAST(sum(il.quantity * il.unit_price) AS DECIMAL(38,2)) AS revenue,
         min(i.invoice_date) AS first_sale_date, CAST(sum(il.quantity) AS BIGINT) AS units
  FROM il
  JOIN invoices i ON i.invoice_id = il.invoice_id
  JOIN stock_items s ON s.stock_item_id = il.stock_item_id
  GROUP BY 1, 2, 3
),
r AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
      FROM range(DATE '2013-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) AS t(d))
SELECT * FROM g WHERE units < 50
UNION ALL
SELECT r.year, r.month, CAST(NULL AS VARCHAR), CAST(0 AS DECIMAL(38,2)), CAST(NULL AS DATE), CAST(0 AS BIGINT)
FROM r WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.year = r.year AND g.month = r.month)
