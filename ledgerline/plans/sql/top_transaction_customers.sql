-- Known customers owning one of the five largest distinct transactions.
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_amount FROM customer_transactions),
top AS (SELECT customer_id FROM t ORDER BY transaction_amount DESC NULLS LAST, customer_transaction_id LIMIT 5)
SELECT customer_id, customer_name, customer_category, phone_number, delivery_city_id
FROM customers
WHERE customer_id IN (SELECT customer_id FROM top)
