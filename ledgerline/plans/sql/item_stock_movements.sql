-- Per stock item and month: units received, units sold and the change since the first movement.
WITH m AS (SELECT stock_item_id, coalesce(last_receipt_date, CAST(last_edited_when AS DATE)) AS day,
                  received_quantity AS received, 0 AS sold
           FROM (SELECT DISTINCT * FROM purchase_order_lines) WHERE received_quantity <> 0
           UNION ALL
           SELECT l.stock_item_id, i.invoice_date, 0, l.quantity
           FROM (SELECT DISTINCT * FROM invoice_lines) l JOIN invoices i ON i.invoice_id = l.invoice_id),
s AS (SELECT stock_item_id, CAST(date_trunc('month', day) AS DATE) AS month_start, sum(received) AS received_units,
             sum(sold) AS sold_units FROM m GROUP BY 1, 2)
SELECT stock_item_id, month_start, received_units, sold_units,
       sum(received_units - sold_units) OVER (PARTITION BY stock_item_id ORDER BY month_start) AS change_to_date
FROM s
