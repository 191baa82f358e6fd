-- Monthly statement of every billed account, months without transactions included.
WITH t AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_date, transaction_amount FROM customer_transactions),
a AS (SELECT coalesce(c.bill_to_customer_id, t.customer_id) AS account_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month_start,
             t.transaction_amount AS amount FROM t LEFT JOIN customers c ON c.customer_id = t.customer_id),
m AS (SELECT account_id, CAST(unnest(generate_series(min(month_start), (SELECT max(month_start) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month_start
      FROM a GROUP BY account_id)
SELECT m.account_id, m.month_start, any_value(n.customer_name) AS account_name,
       CAST(coalesce(sum(a.amount) FILTER (a.month_start < m.month_start), 0) AS DECIMAL(38,2)) AS opening_balance,
       CAST(coalesce(sum(a.amount) FILTER (a.month_start = m.month_start AND a.amount > 0), 0) AS DECIMAL(38,2)) AS charges,
       CAST(coalesce(-sum(a.amount) FILTER (a.month_start = m.month_start AND a.amount < 0), 0) AS DECIMAL(38,2)) AS payments,
       CAST(coalesce(sum(a.amount), 0) AS DECIMAL(38,2)) AS closing_balance
FROM m LEFT JOIN a ON a.account_id = m.account_id AND a.month_start <= m.month_start LEFT JOIN customers n ON n.customer_id = m.account_id
GROUP BY m.account_id, m.month_start
