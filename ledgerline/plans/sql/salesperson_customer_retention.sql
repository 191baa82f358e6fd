-- Per salesperson and month: distinct customers invoiced, those also invoiced by them the month before, and the rate.
WITH a AS (SELECT DISTINCT salesperson_person_id, customer_id,
                  CAST(date_trunc('month', invoice_date) AS DATE) AS month_start
           FROM invoices),
m AS (SELECT x.month_start, x.salesperson_person_id, count(*) AS customers,
             count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM a y WHERE y.salesperson_person_id = x.salesperson_person_id
                 AND y.customer_id = x.customer_id
                 AND y.month_start = CAST(x.month_start - INTERVAL 1 MONTH AS DATE))) AS retained_customers
      FROM a x GROUP BY 1, 2)
SELECT m.month_start, m.salesperson_person_id, m.customers, m.retained_customers,
       CASE WHEN p.customers > 0
            THEN CAST(round(CAST(m.retained_customers AS DECIMAL(38,10)) / p.customers, 4) AS DECIMAL(9,4)) END
         AS retention_rate
FROM m LEFT JOIN m p ON p.salesperson_person_id = m.salesperson_person_id
                    AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
