-- Invoice line totals beside the amounts booked in the customer ledger.
WITH l AS (SELECT invoice_id, sum(extended_price) AS amount FROM (SELECT DISTINCT * FROM invoice_lines) GROUP BY 1),
g AS (SELECT invoice_id, sum(transaction_amount) AS amount FROM (SELECT DISTINCT * FROM customer_transactions)
      WHERE invoice_id IS NOT NULL GROUP BY 1),
ids AS (SELECT invoice_id FROM invoices UNION SELECT invoice_id FROM l UNION SELECT invoice_id FROM g)
SELECT ids.invoice_id, ids.invoice_id IN (SELECT invoice_id FROM invoices) AS is_known, l.amount AS lines_amount,
       g.amount AS ledger_amount, g.amount - l.amount AS difference
FROM ids LEFT JOIN l ON l.invoice_id = ids.invoice_id LEFT JOIN g ON g.invoice_id = ids.invoice_id
