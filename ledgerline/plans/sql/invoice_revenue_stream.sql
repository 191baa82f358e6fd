-- Final monthly revenue of the invoice line stream: each line id once, known invoices only.
SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_start, count(*) AS lines,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines) l
JOIN invoices i ON i.invoice_id = l.invoice_id
GROUP BY 1
