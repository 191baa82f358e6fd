-- Purchases of each customer's two dearest distinct (item, price) pairs, ties cut by item id.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id, unit_price FROM invoice_lines),
pur AS (SELECT i.customer_id, il.stock_item_id, il.unit_price, i.invoice_date
        FROM il JOIN invoices i ON i.invoice_id = il.invoice_id),
pairs AS (SELECT customer_id, stock_item_id, unit_price,
                 row_number() OVER (PARTITION BY customer_id ORDER BY unit_price DESC NULLS LAST, stock_item_id) AS rn
          FROM (SELECT DISTINCT customer_id, stock_item_id, unit_price FROM pur))
SELECT DISTINCT p.customer_id, c.customer_name, p.stock_item_id, p.unit_price, p.invoice_date
FROM pur p
JOIN customers c ON c.customer_id = p.customer_id
JOIN pairs k ON k.customer_id = p.customer_id AND k.stock_item_id = p.stock_item_id AND k.unit_price = p.unit_price
WHERE k.rn <= 2
ORDER BY p.customer_id, p.unit_price
