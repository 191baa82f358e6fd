-- Orders of known customers with a picked line priced above 100 or ordered above 20, in report order.
SELECT o.order_id, strftime(o.order_date, '%d.%m.%Y') AS order_date_text,
       (['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'])[month(o.order_date)] AS month_name,
       CAST(quarter(o.order_date) AS INTEGER) AS quarter,
       CAST((month(o.order_date) + 3) // 4 AS INTEGER) AS year_third,
       c.customer_name
FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE EXISTS (SELECT 1 FROM order_lines l
              WHERE l.order_id = o.order_id AND l.picking_completed_when IS NOT NULL
                AND (l.unit_price > 100 OR l.quantity > 20))
ORDER BY quarter, year_third, order_date_text, order_id
