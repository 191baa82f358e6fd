-- Units per item and month beside the item's units in the previous calendar month.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity FROM invoice_lines),
u AS (SELECT il.stock_item_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_start,
             CAST(sum(il.quantity) AS BIGINT) AS units
      FROM il JOIN invoices i ON i.invoice_id = il.invoice_id
      GROUP BY 1, 2)
SELECT a.stock_item_id, a.month_start, a.units, b.units AS prev_month_units, a.units - b.units AS change
FROM u a
LEFT JOIN u b ON b.stock_item_id = a.stock_item_id AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
