-- Salespeople ranked by monthly invoiced revenue; equal revenue shares a rank.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
tot AS (SELECT invoice_id, sum(quantity * unit_price) AS invoice_total FROM il GROUP BY invoice_id),
m AS (SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_start, i.salesperson_person_id,
             CAST(coalesce(sum(t.invoice_total), 0) AS DECIMAL(38,2)) AS revenue
      FROM invoices i JOIN tot t ON t.invoice_id = i.invoice_id
      GROUP BY 1, 2)
SELECT m.month_start, m.salesperson_person_id, p.full_name, m.revenue,
       CAST(rank() OVER (PARTITION BY m.month_start ORDER BY m.revenue DESC) AS INTEGER) AS sales_rank
FROM m LEFT JOIN people p ON p.person_id = m.salesperson_person_id
