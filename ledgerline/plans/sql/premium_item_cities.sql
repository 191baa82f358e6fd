-- Cities and pickers of orders holding an item that fewer than 3 items out-price.
WITH premium AS (
  SELECT stock_item_id FROM stock_items s
  WHERE unit_price IS NOT NULL
    AND (SELECT count(*) FROM stock_items s2 WHERE s2.unit_price > s.unit_price) < 3
), pairs AS (
  SELECT DISTINCT c.delivery_city_id AS city_id, o.picked_by_person_id
  FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_id IN (SELECT order_id FROM order_lines WHERE stock_item_id IN (SELECT stock_item_id FROM premium))
)
SELECT p.city_id, ci.city_name, p.picked_by_person_id, coalesce(pe.full_name, 'Unknown') AS picker_name
FROM pairs p
JOIN cities ci ON ci.city_id = p.city_id
LEFT JOIN people pe ON pe.person_id = p.picked_by_person_id
