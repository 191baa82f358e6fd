-- Per known customer with lines invoiced in 2015: revenue of each month as m01..m12.
WITH il AS (SELECT DISTINCT invoice_line_id, invoice_id, quantity, unit_price FROM invoice_lines),
x AS (SELECT i.customer_id, month(i.invoice_date) AS m, il.quantity * il.unit_price AS a
      FROM il JOIN invoices i ON i.invoice_id = il.invoice_id
      WHERE year(i.invoice_date) = 2015)
SELECT x.customer_id, c.customer_name,
       CAST(coalesce(sum(a) FILTER (WHERE m = 1), 0) AS DECIMAL(38,2)) AS m01,
       CAST(coalesce(sum(a) FILTER (WHERE m = 2), 0) AS DECIMAL(38,2)) AS m02,
       CAST(coalesce(sum(a) FILTER (WHERE m = 3), 0) AS DECIMAL(38,2)) AS m03,
       CAST(coalesce(sum(a) FILTER (WHERE m = 4), 0) AS DECIMAL(38,2)) AS m04,
       CAST(coalesce(sum(a) FILTER (WHERE m = 5), 0) AS DECIMAL(38,2)) AS m05,
       CAST(coalesce(sum(a) FILTER (WHERE m = 6), 0) AS DECIMAL(38,2)) AS m06,
       CAST(coalesce(sum(a) FILTER (WHERE m = 7), 0) AS DECIMAL(38,2)) AS m07,
       CAST(coalesce(sum(a) FILTER (WHERE m = 8), 0) AS DECIMAL(38,2)) AS m08,
       CAST(coalesce(sum(a) FILTER (WHERE m = 9), 0) AS DECIMAL(38,2)) AS m09,
       CAST(coalesce(sum(a) FILTER (WHERE m = 10), 0) AS DECIMAL(38,2)) AS m10,
       CAST(coalesce(sum(a) FILTER (WHERE m = 11), 0) AS DECIMAL(38,2)) AS m11,
       CAST(coalesce(sum(a) FILTER (WHERE m = 12), 0) AS DECIMAL(38,2)) AS m12
FROM x JOIN customers c ON c.customer_id = x.customer_id
GROUP BY 1, 2
