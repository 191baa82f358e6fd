-- Salespeople NOT IN the salespeople of 2015-07-04's invoices.
SELECT person_id, full_name
FROM people
WHERE is_salesperson
  AND person_id NOT IN (SELECT salesperson_person_id FROM invoices WHERE invoice_date = DATE '2015-07-04')
