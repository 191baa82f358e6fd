-- Charges and payments of each customer lined up cent by cent, oldest first.
WITH t AS (SELECT DISTINCT customer_transaction_id AS id, customer_id, transaction_date, transaction_amount AS amount
           FROM customer_transactions WHERE transaction_amount <> 0),
s AS (SELECT *, abs(amount) AS size, sum(abs(amount)) OVER (PARTITION BY customer_id, amount > 0 ORDER BY transaction_date, id
             ROWS UNBOUNDED PRECEDING) AS upto FROM t)
SELECT c.id AS charge_id, p.id AS payment_id, c.customer_id,
       CAST(least(c.upto, p.upto) - greatest(c.upto - c.size, p.upto - p.size) AS DECIMAL(18,2)) AS amount
FROM s c JOIN s p ON c.customer_id = p.customer_id AND c.amount > 0 AND p.amount < 0
                 AND c.upto - c.size < p.upto AND p.upto - p.size < c.upto
