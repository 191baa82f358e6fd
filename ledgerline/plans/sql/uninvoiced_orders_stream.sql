-- Orders without an invoice 14 days after they arrived, as far as both tables have passed that time.
SELECT o.order_id, o.customer_id, o.order_date, o.last_edited_when + INTERVAL 14 DAY AS deadline FROM sales_orders o
WHERE o.last_edited_when + INTERVAL 14 DAY < (SELECT max(last_edited_when) FROM sales_orders)
  AND o.last_edited_when + INTERVAL 14 DAY < (SELECT max(last_edited_when) FROM invoices)
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id AND i.last_edited_when <= o.last_edited_when + INTERVAL 14 DAY)
