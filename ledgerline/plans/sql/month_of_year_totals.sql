-- Per month number, years merged: transactions joined to every line of their invoice's order.
WITH ct AS (SELECT DISTINCT customer_transaction_id, invoice_id, transaction_date, transaction_amount
            FROM customer_transactions WHERE invoice_id IS NOT NULL),
ol AS (SELECT DISTINCT order_line_id, order_id, unit_price FROM order_lines),
j AS (SELECT ct.transaction_date, ct.transaction_amount, ol.unit_price
      FROM ct JOIN invoices i ON i.invoice_id = ct.invoice_id JOIN ol ON ol.order_id = i.order_id)
SELECT CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS transaction_total,
       CASE WHEN count(unit_price) > 0 THEN CAST(CAST((2 * CAST(sum(unit_price) * 100 AS HUGEINT) * 10000 + count(unit_price)) // (2 * count(unit_price)) AS DECIMAL(22,0)) * 0.000001 AS DECIMAL(22,6)) END AS avg_unit_price
FROM j
GROUP BY 1
ORDER BY 1
