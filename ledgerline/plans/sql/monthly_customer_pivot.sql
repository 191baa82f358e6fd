-- Monthly invoice counts of customers 2..6 under the labels of customers 2..6, as five columns.
WITH lab AS (
  SELECT customer_id,
         CASE WHEN length(rtrim(customer_name)) - instr(rtrim(customer_name), '(') - 1 > 0
              THEN substring(rtrim(customer_name), instr(rtrim(customer_name), '(') + 1,
                             length(rtrim(customer_name)) - instr(rtrim(customer_name), '(') - 1)
              ELSE '' END AS label
  FROM customers
),
inv AS (SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS ms, l.label
        FROM invoices i JOIN lab l ON l.customer_id = i.customer_id
        WHERE i.customer_id BETWEEN 2 AND 6)
SELECT strftime(ms, '%d.%m.%Y') AS month_start_text,
       count(*) FILTER (WHERE label = (SELECT label FROM lab WHERE customer_id = 2)) AS label_1,
       count(*) FILTER (WHERE label = (SELECT label FROM lab WHERE customer_id = 3)) AS label_2,
       count(*) FILTER (WHERE label = (SELECT label FROM lab WHERE customer_id = 4)) AS label_3,
       count(*) FILTER (WHERE label = (SELECT label FROM lab WHERE customer_id = 5)) AS label_4,
       count(*) FILTER (WHERE label = (SELECT label FROM lab WHERE customer_id = 6)) AS label_5
FROM inv
GROUP BY ms
ORDER BY ms
