-- The ten newest orders of known customers with the salesperson's name.
WITH newest AS (
  SELECT o.order_id, o.order_date, o.customer_id, c.customer_name, c.phone_number, o.salesperson_person_id
  FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
  ORDER BY o.order_date DESC, o.order_id DESC
  LIMIT 10
)
SELECT n.order_id, n.order_date, n.customer_id, n.customer_name, n.phone_number, n.salesperson_person_id,
       p.full_name AS salesperson_full_name
FROM newest n LEFT JOIN people p ON p.person_id = n.salesperson_person_id
ORDER BY n.order_date DESC, n.order_id DESC
