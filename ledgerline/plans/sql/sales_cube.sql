-- Units, revenue and customers for every combination of month, customer category and brand, with subtotals.
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, quantity, unit_price FROM invoice_lines),
r AS (SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_start, c.customer_category, s.brand, l.quantity, l.unit_price, i.customer_id
      FROM l JOIN invoices i ON i.invoice_id = l.invoice_id LEFT JOIN customers c ON c.customer_id = i.customer_id
      LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id)
SELECT month_start, customer_category, brand, grouping(month_start) = 1 AS all_months, grouping(customer_category) = 1 AS all_categories,
       grouping(brand) = 1 AS all_brands, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM r GROUP BY CUBE (month_start, customer_category, brand) HAVING count(*) > 0
