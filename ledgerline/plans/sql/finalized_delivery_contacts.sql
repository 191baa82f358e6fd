-- The finalized January 2013 air-freight orders with method, supplier and contact names.
SELECT p.purchase_order_id, d.delivery_method_name, p.expected_delivery_date, s.supplier_name,
       p.contact_person_id, pe.full_name AS contact_full_name
FROM purchase_orders p
JOIN delivery_methods d ON d.delivery_method_id = p.delivery_method_id
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN people pe ON pe.person_id = p.contact_person_id
WHERE p.is_order_finalized
  AND p.expected_delivery_date BETWEEN DATE '2013-01-01' AND DATE '2013-01-31'
  AND d.delivery_method_name IN ('Air Freight', 'Refrigerated Air Freight')
