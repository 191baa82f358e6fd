-- Final per-customer totals of the transaction stream: each transaction id once.
SELECT customer_id, count(*) AS transactions,
       CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(outstanding_balance), 0) AS DECIMAL(28,2)) AS outstanding,
       max(transaction_date) AS last_transaction_date
FROM (SELECT DISTINCT * FROM customer_transactions)
GROUP BY customer_id
