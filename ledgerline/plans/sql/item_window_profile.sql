-- Positions by lower-cased name, neighbours, letter counts and weight tiles of 30.
WITH s AS (
  SELECT *, lower(stock_item_name) AS lname, substring(lower(stock_item_name), 1, 1) AS letter
  FROM stock_items
)
SELECT stock_item_id, stock_item_name, brand, unit_price,
       CAST(row_number() OVER (PARTITION BY letter ORDER BY lname, stock_item_id) AS INTEGER) AS letter_row_number,
       count(*) OVER () AS total_count,
       count(*) OVER (PARTITION BY letter) AS letter_count,
       lead(stock_item_id) OVER w AS next_item_id,
       lag(stock_item_id) OVER w AS prev_item_id,
       CASE WHEN row_number() OVER w > 2 THEN lag(stock_item_name, 2) OVER w ELSE 'No items' END AS prev2_item_name,
       CAST(ntile(30) OVER (ORDER BY typical_weight_per_unit NULLS FIRST, stock_item_id) AS INTEGER) AS weight_group
FROM s
WINDOW w AS (ORDER BY lname, stock_item_id)
