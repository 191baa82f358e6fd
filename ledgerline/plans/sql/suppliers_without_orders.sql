-- Suppliers that no purchase order names.
SELECT supplier_id, supplier_name
FROM suppliers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders p WHERE p.supplier_id = s.supplier_id)
