-- For each month of 2016, the two item names with most units (ties: name ascending).
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity FROM invoice_lines),
u AS (SELECT CAST(month(i.invoice_date) AS INTEGER) AS month, s.stock_item_name, CAST(sum(il.quantity) AS BIGINT) AS units
      FROM il
      JOIN invoices i ON i.invoice_id = il.invoice_id
      JOIN stock_items s ON s.stock_item_id = il.stock_item_id
      WHERE year(i.invoice_date) = 2016
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC, stock_item_name) AS INTEGER) AS item_rank FROM u)
SELECT month, (['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'])[month] AS month_name, item_rank, stock_item_name, units
FROM r WHERE item_rank <= 2
ORDER BY month, item_rank
