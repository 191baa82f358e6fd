-- The ten newest orders of known customers, larger order id first on ties.
SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.phone_number, o.salesperson_person_id,
       o.picked_by_person_id, o.expected_delivery_date, o.picking_completed_when
FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
ORDER BY o.order_date DESC, o.order_id DESC
LIMIT 10
