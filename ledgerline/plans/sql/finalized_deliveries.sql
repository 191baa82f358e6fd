-- Finalized purchase orders expected in January 2013 by air freight.
SELECT p.purchase_order_id, p.supplier_id, p.order_date, p.delivery_method_id, d.delivery_method_name,
       p.contact_person_id, p.expected_delivery_date, p.supplier_reference, p.is_order_finalized, s.supplier_name
FROM purchase_orders p
JOIN delivery_methods d ON d.delivery_method_id = p.delivery_method_id
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE p.is_order_finalized
  AND p.expected_delivery_date BETWEEN DATE '2013-01-01' AND DATE '2013-01-31'
  AND d.delivery_method_name IN ('Air Freight', 'Refrigerated Air Freight')
ORDER BY p.expected_delivery_date, p.purchase_order_id
