-- Purchases at each customer's two highest distinct price levels (null is the lowest level).
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, unit_price FROM invoice_lines),
pur AS (SELECT i.customer_id, c.customer_name, il.stock_item_id, il.unit_price, i.invoice_date
        FROM il JOIN invoices i ON i.invoice_id = il.invoice_id JOIN customers c ON c.customer_id = i.customer_id),
lv AS (SELECT customer_id, unit_price,
              dense_rank() OVER (PARTITION BY customer_id ORDER BY unit_price DESC NULLS LAST) AS lvl
       FROM (SELECT DISTINCT customer_id, unit_price FROM pur))
SELECT DISTINCT p.customer_id, p.customer_name, p.stock_item_id, p.unit_price, p.invoice_date
FROM pur p JOIN lv ON lv.customer_id = p.customer_id AND lv.unit_price IS NOT DISTINCT FROM p.unit_price
WHERE lv.lvl <= 2
