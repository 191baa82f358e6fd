-- Distinct invoice lines whose invoice or stock item is unknown.
WITH l AS (SELECT DISTINCT invoice_line_id, invoice_id, stock_item_id FROM invoice_lines)
SELECT l.invoice_line_id, l.invoice_id, l.stock_item_id,
       CASE WHEN i.invoice_id IS NULL AND s.stock_item_id IS NULL THEN 'unknown_invoice_and_item'
            WHEN i.invoice_id IS NULL THEN 'unknown_invoice'
            ELSE 'unknown_item' END AS reason
FROM l
LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id
WHERE i.invoice_id IS NULL OR s.stock_item_id IS NULL
