-- Per stock item and invoice month: units, sales value, profit and margin (exact, rounded half up).
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, extended_price, tax_amount, line_profit
           FROM invoice_lines),
m AS (SELECT l.stock_item_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_start,
             CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.extended_price - l.tax_amount) AS sales_value, sum(l.line_profit) AS profit
      FROM l JOIN invoices i ON i.invoice_id = l.invoice_id GROUP BY 1, 2)
SELECT m.stock_item_id, s.stock_item_name, m.month_start, m.units,
       CAST(m.sales_value AS DECIMAL(28,2)) AS sales_value, CAST(m.profit AS DECIMAL(28,2)) AS profit,
       CASE WHEN m.sales_value <> 0 THEN CAST(sign(m.profit) * sign(m.sales_value) * ((20000 * CAST(abs(m.profit) * 100 AS HUGEINT)
            + CAST(abs(m.sales_value) * 100 AS HUGEINT)) // (2 * CAST(abs(m.sales_value) * 100 AS HUGEINT))) / 10000 AS DECIMAL(9,4)) END AS margin
FROM m LEFT JOIN stock_items s ON s.stock_item_id = m.stock_item_id
