-- Customers whose open (unfinalized) outstanding balance exceeds their credit limit.
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, outstanding_balance, is_finalized
           FROM customer_transactions),
b AS (SELECT customer_id, CAST(coalesce(sum(outstanding_balance), 0) AS DECIMAL(28,2)) AS open_balance,
             count(*) AS open_transactions
      FROM t WHERE NOT is_finalized GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.credit_limit, b.open_balance,
       CAST(b.open_balance - c.credit_limit AS DECIMAL(28,2)) AS over_limit, b.open_transactions
FROM customers c JOIN b ON b.customer_id = c.customer_id
WHERE c.credit_limit IS NOT NULL AND b.open_balance > c.credit_limit
ORDER BY over_limit DESC, c.customer_id
