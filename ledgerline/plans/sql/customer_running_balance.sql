-- Each distinct transaction with its customer's running total by date, then id.
SELECT customer_transaction_id, customer_id, transaction_date, transaction_amount,
       CAST(coalesce(sum(transaction_amount) OVER (
             PARTITION BY customer_id ORDER BY transaction_date, customer_transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2)) AS running_balance
FROM (SELECT DISTINCT customer_transaction_id, customer_id, transaction_date, transaction_amount
      FROM customer_transactions)
