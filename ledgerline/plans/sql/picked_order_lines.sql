-- Picked order lines priced above 100 or ordered above 20, with their order's columns.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT o.order_id, o.customer_id, o.salesperson_person_id, o.picked_by_person_id, o.contact_person_id,
       o.backorder_order_id, o.order_date, o.expected_delivery_date, o.customer_purchase_order_number,
       o.is_undersupply_backordered, o.comments, o.picking_completed_when AS order_picking_completed_when,
       o.last_edited_when AS order_last_edited_when, l.order_line_id, l.stock_item_id, l.description,
       l.package_type_id, l.quantity, l.unit_price, l.tax_rate, l.picked_quantity,
       l.picking_completed_when AS line_picking_completed_when, l.last_edited_when AS line_last_edited_when
FROM l JOIN sales_orders o ON o.order_id = l.order_id
WHERE l.picking_completed_when IS NOT NULL AND (l.unit_price > 100 OR l.quantity > 20)
