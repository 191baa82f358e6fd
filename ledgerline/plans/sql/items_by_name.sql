-- Stock items whose lower-cased name contains 'urgent' or begins with 'animal'.
SELECT stock_item_id, stock_item_name
FROM stock_items
WHERE contains(lower(stock_item_name), 'urgent') OR starts_with(lower(stock_item_name), 'animal')
