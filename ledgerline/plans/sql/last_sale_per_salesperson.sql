-- Each person's latest invoice with lines (known person and customer; ties: larger invoice id).
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
tot AS (SELECT invoice_id, sum(quantity * unit_price) AS invoice_total FROM il GROUP BY invoice_id),
cand AS (SELECT i.invoice_id, i.invoice_date, i.customer_id, i.salesperson_person_id, t.invoice_total
         FROM invoices i JOIN tot t ON t.invoice_id = i.invoice_id
         WHERE i.salesperson_person_id IN (SELECT person_id FROM people)
           AND i.customer_id IN (SELECT customer_id FROM customers)),
r AS (SELECT *, row_number() OVER (PARTITION BY salesperson_person_id ORDER BY invoice_date DESC, invoice_id DESC) AS rn
      FROM cand)
SELECT p.person_id, p.full_name, r.customer_id, c.customer_name, r.invoice_date,
       CAST(r.invoice_total AS DECIMAL(38,2)) AS invoice_total
FROM r
JOIN people p ON p.person_id = r.salesperson_person_id
JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rn = 1
