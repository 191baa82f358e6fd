-- Purchase order lines beside the last price at which their item sold before the order.
WITH l AS (SELECT DISTINCT l.purchase_order_line_id, l.stock_item_id, p.order_date, l.ordered_quantity, l.unit_price
           FROM purchase_order_lines l JOIN purchase_orders p ON p.purchase_order_id = l.purchase_order_id),
s AS (SELECT DISTINCT n.invoice_line_id, n.stock_item_id, n.unit_price, i.invoice_date
      FROM invoice_lines n JOIN invoices i ON i.invoice_id = n.invoice_id WHERE n.unit_price IS NOT NULL),
d AS (SELECT stock_item_id, invoice_date, arg_max(unit_price, invoice_line_id) AS price FROM s GROUP BY ALL)
SELECT l.purchase_order_line_id, l.stock_item_id, l.order_date, l.unit_price, d.invoice_date AS last_sale_date, d.price AS last_sale_price,
       CAST(l.ordered_quantity * (d.price - l.unit_price) AS DECIMAL(38,2)) AS expected_margin
FROM l LEFT JOIN d ON d.stock_item_id = l.stock_item_id AND d.invoice_date = (
    SELECT max(e.invoice_date) FROM d e WHERE e.stock_item_id = l.stock_item_id AND e.invoice_date < l.order_date)
