-- Each customer's orders as periods parted by pauses of more than 90 days.
WITH p AS (SELECT customer_id, order_date, lag(order_date) OVER w AS before FROM sales_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR order_date - before > 90 THEN 1 ELSE 0 END)
             OVER (PARTITION BY customer_id ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS period
      FROM (SELECT * FROM p ORDER BY customer_id, order_date, before NULLS FIRST))
SELECT customer_id, min(order_date) AS period_start, max(order_date) AS period_end, count(*) AS orders,
       CAST(max(CASE WHEN order_date - before > 90 THEN order_date - before END) AS INTEGER) AS pause_days,
       (SELECT max(order_date) FROM sales_orders) - max(order_date) <= 90 AS is_open
FROM n GROUP BY customer_id, period
