-- Invoices with no invoice line.
SELECT invoice_id, customer_id, order_id, invoice_date
FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM invoice_lines l WHERE l.invoice_id = i.invoice_id)
