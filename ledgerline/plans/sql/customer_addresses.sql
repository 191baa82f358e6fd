-- Non-null address lines of customers whose name begins with 'Quillfeather Toys' (any case).
WITH c AS (SELECT * FROM customers WHERE starts_with(lower(customer_name), 'quillfeather toys'))
SELECT customer_id, customer_name, address_column, address_line FROM (
  SELECT customer_id, customer_name, 'delivery_address_line1' AS address_column, delivery_address_line1 AS address_line FROM c
  UNION ALL SELECT customer_id, customer_name, 'delivery_address_line2', delivery_address_line2 FROM c
  UNION ALL SELECT customer_id, customer_name, 'postal_address_line1', postal_address_line1 FROM c
  UNION ALL SELECT customer_id, customer_name, 'postal_address_line2', postal_address_line2 FROM c
)
WHERE address_line IS NOT NULL
ORDER BY customer_name, address_column, customer_id
