-- Every sales order with the dates of picking, invoicing, delivery and settlement.
WITH i AS (SELECT order_id, min(invoice_date) AS invoiced_date,
                  CASE WHEN bool_and(confirmed_delivery_time IS NOT NULL)
                       THEN CAST(max(confirmed_delivery_time) AS DATE) END AS delivered_date
           FROM invoices GROUP BY 1),
s AS (SELECT v.order_id, CASE WHEN bool_and(c.finalization_date IS NOT NULL) THEN max(c.finalization_date) END AS settled_date
      FROM customer_transactions c JOIN invoices v ON v.invoice_id = c.invoice_id GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_date, CAST(o.picking_completed_when AS DATE) AS picked_date, i.invoiced_date,
       i.delivered_date, s.settled_date, date_diff('day', o.order_date, s.settled_date) AS days_to_settle
FROM sales_orders o LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id
