-- Salespeople with no invoice on 2015-07-04 (NOT EXISTS).
SELECT person_id, full_name
FROM people p
WHERE is_salesperson
  AND NOT EXISTS (SELECT 1 FROM invoices i
                  WHERE i.salesperson_person_id = p.person_id AND i.invoice_date = DATE '2015-07-04')
