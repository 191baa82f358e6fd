-- One row per invoice with lines: line count, units and total.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines)
SELECT i.invoice_id, i.invoice_date, i.customer_id, i.salesperson_person_id, count(*) AS lines,
       CAST(sum(il.quantity) AS BIGINT) AS units, CAST(sum(il.quantity * il.unit_price) AS DECIMAL(38,2)) AS invoice_total
FROM il JOIN invoices i ON i.invoice_id = il.invoice_id
GROUP BY i.invoice_id, i.invoice_date, i.customer_id, i.salesperson_person_id
