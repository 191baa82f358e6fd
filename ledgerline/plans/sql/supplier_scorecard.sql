-- Every supplier with its fill rate, lead time and late lines.
WITH o AS (SELECT supplier_id, count(*) AS n FROM purchase_orders GROUP BY 1),
l AS (SELECT p.supplier_id, count(*) AS n,
             CAST(sum(least(l.received_quantity, l.ordered_quantity)) FILTER (WHERE l.is_line_finalized) AS DOUBLE)
             / nullif(sum(l.ordered_quantity) FILTER (WHERE l.is_line_finalized), 0) AS fill_rate,
             avg(date_diff('day', p.order_date, l.last_receipt_date)) AS mean_lead_days,
             count(*) FILTER (WHERE l.last_receipt_date > p.expected_delivery_date) AS late_lines
      FROM (SELECT DISTINCT * FROM purchase_order_lines) l
      JOIN purchase_orders p ON p.purchase_order_id = l.purchase_order_id GROUP BY 1)
SELECT s.supplier_id, s.supplier_name, coalesce(o.n, 0) AS purchase_orders, coalesce(l.n, 0) AS lines, l.fill_rate,
       l.mean_lead_days, coalesce(l.late_lines, 0) AS late_lines
FROM suppliers s LEFT JOIN o ON o.supplier_id = s.supplier_id LEFT JOIN l ON l.supplier_id = s.supplier_id
