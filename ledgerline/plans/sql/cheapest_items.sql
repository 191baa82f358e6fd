-- Items at the minimum non-null unit price.
SELECT stock_item_id, stock_item_name, unit_price
FROM stock_items
WHERE unit_price = (SELECT min(unit_price) FROM stock_items)
