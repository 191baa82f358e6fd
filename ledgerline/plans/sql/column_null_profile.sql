-- Rows, nulls and distinct non-null values of every column.
SELECT 'stock_items' AS table_name, 'stock_item_id' AS column_name, count(*) AS rows, count(*) - count(stock_item_id) AS nulls, count(DISTINCT stock_item_id) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'stock_item_name' AS column_name, count(*) AS rows, count(*) - count(stock_item_name) AS nulls, count(DISTINCT stock_item_name) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls, count(DISTINCT supplier_id) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'color' AS column_name, count(*) AS rows, count(*) - count(color) AS nulls, count(DISTINCT color) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'size' AS column_name, count(*) AS rows, count(*) - count(size) AS nulls, count(DISTINCT size) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'brand' AS column_name, count(*) AS rows, count(*) - count(brand) AS nulls, count(DISTINCT brand) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'unit_price' AS column_name, count(*) AS rows, count(*) - count(unit_price) AS nulls, count(DISTINCT unit_price) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'recommended_retail_price' AS column_name, count(*) AS rows, count(*) - count(recommended_retail_price) AS nulls, count(DISTINCT recommended_retail_price) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'tax_rate' AS column_name, count(*) AS rows, count(*) - count(tax_rate) AS nulls, count(DISTINCT tax_rate) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'typical_weight_per_unit' AS column_name, count(*) AS rows, count(*) - count(typical_weight_per_unit) AS nulls, count(DISTINCT typical_weight_per_unit) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'is_chiller_stock' AS column_name, count(*) AS rows, count(*) - count(is_chiller_stock) AS nulls, count(DISTINCT is_chiller_stock) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'marketing_comments' AS column_name, count(*) AS rows, count(*) - count(marketing_comments) AS nulls, count(DISTINCT marketing_comments) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'search_details' AS column_name, count(*) AS rows, count(*) - count(search_details) AS nulls, count(DISTINCT search_details) AS distinct_values FROM stock_items
UNION ALL
SELECT 'stock_items' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM stock_items
UNION ALL
SELECT 'people' AS table_name, 'person_id' AS column_name, count(*) AS rows, count(*) - count(person_id) AS nulls, count(DISTINCT person_id) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'full_name' AS column_name, count(*) AS rows, count(*) - count(full_name) AS nulls, count(DISTINCT full_name) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'preferred_name' AS column_name, count(*) AS rows, count(*) - count(preferred_name) AS nulls, count(DISTINCT preferred_name) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'is_employee' AS column_name, count(*) AS rows, count(*) - count(is_employee) AS nulls, count(DISTINCT is_employee) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'is_salesperson' AS column_name, count(*) AS rows, count(*) - count(is_salesperson) AS nulls, count(DISTINCT is_salesperson) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'phone_number' AS column_name, count(*) AS rows, count(*) - count(phone_number) AS nulls, count(DISTINCT phone_number) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'email_address' AS column_name, count(*) AS rows, count(*) - count(email_address) AS nulls, count(DISTINCT email_address) AS distinct_values FROM people
UNION ALL
SELECT 'people' AS table_name, 'valid_from' AS column_name, count(*) AS rows, count(*) - count(valid_from) AS nulls, count(DISTINCT valid_from) AS distinct_values FROM people
UNION ALL
SELECT 'delivery_methods' AS table_name, 'delivery_method_id' AS column_name, count(*) AS rows, count(*) - count(delivery_method_id) AS nulls, count(DISTINCT delivery_method_id) AS distinct_values FROM delivery_methods
UNION ALL
SELECT 'delivery_methods' AS table_name, 'delivery_method_name' AS column_name, count(*) AS rows, count(*) - count(delivery_method_name) AS nulls, count(DISTINCT delivery_method_name) AS distinct_values FROM delivery_methods
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, count(*) AS rows, count(*) - count(city_id) AS nulls, count(DISTINCT city_id) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, count(*) AS rows, count(*) - count(city_name) AS nulls, count(DISTINCT city_name) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'state_province_code' AS column_name, count(*) AS rows, count(*) - count(state_province_code) AS nulls, count(DISTINCT state_province_code) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'country_id' AS column_name, count(*) AS rows, count(*) - count(country_id) AS nulls, count(DISTINCT country_id) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'country_name' AS column_name, count(*) AS rows, count(*) - count(country_name) AS nulls, count(DISTINCT country_name) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'iso_alpha3_code' AS column_name, count(*) AS rows, count(*) - count(iso_alpha3_code) AS nulls, count(DISTINCT iso_alpha3_code) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'iso_numeric_code' AS column_name, count(*) AS rows, count(*) - count(iso_numeric_code) AS nulls, count(DISTINCT iso_numeric_code) AS distinct_values FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'latest_recorded_population' AS column_name, count(*) AS rows, count(*) - count(latest_recorded_population) AS nulls, count(DISTINCT latest_recorded_population) AS distinct_values FROM cities
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls, count(DISTINCT supplier_id) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, count(*) AS rows, count(*) - count(supplier_name) AS nulls, count(DISTINCT supplier_name) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_category' AS column_name, count(*) AS rows, count(*) - count(supplier_category) AS nulls, count(DISTINCT supplier_category) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'primary_contact_person_id' AS column_name, count(*) AS rows, count(*) - count(primary_contact_person_id) AS nulls, count(DISTINCT primary_contact_person_id) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'delivery_method_id' AS column_name, count(*) AS rows, count(*) - count(delivery_method_id) AS nulls, count(DISTINCT delivery_method_id) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'delivery_city_id' AS column_name, count(*) AS rows, count(*) - count(delivery_city_id) AS nulls, count(DISTINCT delivery_city_id) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'phone_number' AS column_name, count(*) AS rows, count(*) - count(phone_number) AS nulls, count(DISTINCT phone_number) AS distinct_values FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'payment_days' AS column_name, count(*) AS rows, count(*) - count(payment_days) AS nulls, count(DISTINCT payment_days) AS distinct_values FROM suppliers
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) AS rows, count(*) - count(customer_name) AS nulls, count(DISTINCT customer_name) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'bill_to_customer_id' AS column_name, count(*) AS rows, count(*) - count(bill_to_customer_id) AS nulls, count(DISTINCT bill_to_customer_id) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_category' AS column_name, count(*) AS rows, count(*) - count(customer_category) AS nulls, count(DISTINCT customer_category) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'buying_group' AS column_name, count(*) AS rows, count(*) - count(buying_group) AS nulls, count(DISTINCT buying_group) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'primary_contact_person_id' AS column_name, count(*) AS rows, count(*) - count(primary_contact_person_id) AS nulls, count(DISTINCT primary_contact_person_id) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'delivery_method_id' AS column_name, count(*) AS rows, count(*) - count(delivery_method_id) AS nulls, count(DISTINCT delivery_method_id) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'delivery_city_id' AS column_name, count(*) AS rows, count(*) - count(delivery_city_id) AS nulls, count(DISTINCT delivery_city_id) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'postal_city_id' AS column_name, count(*) AS rows, count(*) - count(postal_city_id) AS nulls, count(DISTINCT postal_city_id) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'credit_limit' AS column_name, count(*) AS rows, count(*) - count(credit_limit) AS nulls, count(DISTINCT credit_limit) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'account_opened_date' AS column_name, count(*) AS rows, count(*) - count(account_opened_date) AS nulls, count(DISTINCT account_opened_date) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'phone_number' AS column_name, count(*) AS rows, count(*) - count(phone_number) AS nulls, count(DISTINCT phone_number) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'delivery_address_line1' AS column_name, count(*) AS rows, count(*) - count(delivery_address_line1) AS nulls, count(DISTINCT delivery_address_line1) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'delivery_address_line2' AS column_name, count(*) AS rows, count(*) - count(delivery_address_line2) AS nulls, count(DISTINCT delivery_address_line2) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'delivery_postal_code' AS column_name, count(*) AS rows, count(*) - count(delivery_postal_code) AS nulls, count(DISTINCT delivery_postal_code) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'delivery_instructions' AS column_name, count(*) AS rows, count(*) - count(delivery_instructions) AS nulls, count(DISTINCT delivery_instructions) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'postal_address_line1' AS column_name, count(*) AS rows, count(*) - count(postal_address_line1) AS nulls, count(DISTINCT postal_address_line1) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'postal_address_line2' AS column_name, count(*) AS rows, count(*) - count(postal_address_line2) AS nulls, count(DISTINCT postal_address_line2) AS distinct_values FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'postal_postal_code' AS column_name, count(*) AS rows, count(*) - count(postal_postal_code) AS nulls, count(DISTINCT postal_postal_code) AS distinct_values FROM customers
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'salesperson_person_id' AS column_name, count(*) AS rows, count(*) - count(salesperson_person_id) AS nulls, count(DISTINCT salesperson_person_id) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'picked_by_person_id' AS column_name, count(*) AS rows, count(*) - count(picked_by_person_id) AS nulls, count(DISTINCT picked_by_person_id) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'contact_person_id' AS column_name, count(*) AS rows, count(*) - count(contact_person_id) AS nulls, count(DISTINCT contact_person_id) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'backorder_order_id' AS column_name, count(*) AS rows, count(*) - count(backorder_order_id) AS nulls, count(DISTINCT backorder_order_id) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, count(*) AS rows, count(*) - count(order_date) AS nulls, count(DISTINCT order_date) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'expected_delivery_date' AS column_name, count(*) AS rows, count(*) - count(expected_delivery_date) AS nulls, count(DISTINCT expected_delivery_date) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'customer_purchase_order_number' AS column_name, count(*) AS rows, count(*) - count(customer_purchase_order_number) AS nulls, count(DISTINCT customer_purchase_order_number) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'is_undersupply_backordered' AS column_name, count(*) AS rows, count(*) - count(is_undersupply_backordered) AS nulls, count(DISTINCT is_undersupply_backordered) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'comments' AS column_name, count(*) AS rows, count(*) - count(comments) AS nulls, count(DISTINCT comments) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'picking_completed_when' AS column_name, count(*) AS rows, count(*) - count(picking_completed_when) AS nulls, count(DISTINCT picking_completed_when) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'sales_orders' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM sales_orders
UNION ALL
SELECT 'order_lines' AS table_name, 'order_line_id' AS column_name, count(*) AS rows, count(*) - count(order_line_id) AS nulls, count(DISTINCT order_line_id) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'stock_item_id' AS column_name, count(*) AS rows, count(*) - count(stock_item_id) AS nulls, count(DISTINCT stock_item_id) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls, count(DISTINCT description) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'package_type_id' AS column_name, count(*) AS rows, count(*) - count(package_type_id) AS nulls, count(DISTINCT package_type_id) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, count(DISTINCT quantity) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) AS rows, count(*) - count(unit_price) AS nulls, count(DISTINCT unit_price) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'tax_rate' AS column_name, count(*) AS rows, count(*) - count(tax_rate) AS nulls, count(DISTINCT tax_rate) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'picked_quantity' AS column_name, count(*) AS rows, count(*) - count(picked_quantity) AS nulls, count(DISTINCT picked_quantity) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'picking_completed_when' AS column_name, count(*) AS rows, count(*) - count(picking_completed_when) AS nulls, count(DISTINCT picking_completed_when) AS distinct_values FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM order_lines
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, count(*) AS rows, count(*) - count(invoice_id) AS nulls, count(DISTINCT invoice_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'bill_to_customer_id' AS column_name, count(*) AS rows, count(*) - count(bill_to_customer_id) AS nulls, count(DISTINCT bill_to_customer_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) - count(order_id) AS nulls, count(DISTINCT order_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'delivery_method_id' AS column_name, count(*) AS rows, count(*) - count(delivery_method_id) AS nulls, count(DISTINCT delivery_method_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'contact_person_id' AS column_name, count(*) AS rows, count(*) - count(contact_person_id) AS nulls, count(DISTINCT contact_person_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'accounts_person_id' AS column_name, count(*) AS rows, count(*) - count(accounts_person_id) AS nulls, count(DISTINCT accounts_person_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'salesperson_person_id' AS column_name, count(*) AS rows, count(*) - count(salesperson_person_id) AS nulls, count(DISTINCT salesperson_person_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'packed_by_person_id' AS column_name, count(*) AS rows, count(*) - count(packed_by_person_id) AS nulls, count(DISTINCT packed_by_person_id) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_date' AS column_name, count(*) AS rows, count(*) - count(invoice_date) AS nulls, count(DISTINCT invoice_date) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'is_credit_note' AS column_name, count(*) AS rows, count(*) - count(is_credit_note) AS nulls, count(DISTINCT is_credit_note) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'delivery_instructions' AS column_name, count(*) AS rows, count(*) - count(delivery_instructions) AS nulls, count(DISTINCT delivery_instructions) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'total_dry_items' AS column_name, count(*) AS rows, count(*) - count(total_dry_items) AS nulls, count(DISTINCT total_dry_items) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'total_chiller_items' AS column_name, count(*) AS rows, count(*) - count(total_chiller_items) AS nulls, count(DISTINCT total_chiller_items) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'confirmed_delivery_time' AS column_name, count(*) AS rows, count(*) - count(confirmed_delivery_time) AS nulls, count(DISTINCT confirmed_delivery_time) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM invoices
UNION ALL
SELECT 'invoice_lines' AS table_name, 'invoice_line_id' AS column_name, count(*) AS rows, count(*) - count(invoice_line_id) AS nulls, count(DISTINCT invoice_line_id) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'invoice_id' AS column_name, count(*) AS rows, count(*) - count(invoice_id) AS nulls, count(DISTINCT invoice_id) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'stock_item_id' AS column_name, count(*) AS rows, count(*) - count(stock_item_id) AS nulls, count(DISTINCT stock_item_id) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls, count(DISTINCT description) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'package_type_id' AS column_name, count(*) AS rows, count(*) - count(package_type_id) AS nulls, count(DISTINCT package_type_id) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(*) - count(quantity) AS nulls, count(DISTINCT quantity) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'unit_price' AS column_name, count(*) AS rows, count(*) - count(unit_price) AS nulls, count(DISTINCT unit_price) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'tax_rate' AS column_name, count(*) AS rows, count(*) - count(tax_rate) AS nulls, count(DISTINCT tax_rate) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'tax_amount' AS column_name, count(*) AS rows, count(*) - count(tax_amount) AS nulls, count(DISTINCT tax_amount) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'line_profit' AS column_name, count(*) AS rows, count(*) - count(line_profit) AS nulls, count(DISTINCT line_profit) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'extended_price' AS column_name, count(*) AS rows, count(*) - count(extended_price) AS nulls, count(DISTINCT extended_price) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'invoice_lines' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM invoice_lines
UNION ALL
SELECT 'customer_transactions' AS table_name, 'customer_transaction_id' AS column_name, count(*) AS rows, count(*) - count(customer_transaction_id) AS nulls, count(DISTINCT customer_transaction_id) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) - count(customer_id) AS nulls, count(DISTINCT customer_id) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'transaction_type_id' AS column_name, count(*) AS rows, count(*) - count(transaction_type_id) AS nulls, count(DISTINCT transaction_type_id) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'invoice_id' AS column_name, count(*) AS rows, count(*) - count(invoice_id) AS nulls, count(DISTINCT invoice_id) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'payment_method_id' AS column_name, count(*) AS rows, count(*) - count(payment_method_id) AS nulls, count(DISTINCT payment_method_id) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'transaction_date' AS column_name, count(*) AS rows, count(*) - count(transaction_date) AS nulls, count(DISTINCT transaction_date) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'amount_excluding_tax' AS column_name, count(*) AS rows, count(*) - count(amount_excluding_tax) AS nulls, count(DISTINCT amount_excluding_tax) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'tax_amount' AS column_name, count(*) AS rows, count(*) - count(tax_amount) AS nulls, count(DISTINCT tax_amount) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'transaction_amount' AS column_name, count(*) AS rows, count(*) - count(transaction_amount) AS nulls, count(DISTINCT transaction_amount) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'outstanding_balance' AS column_name, count(*) AS rows, count(*) - count(outstanding_balance) AS nulls, count(DISTINCT outstanding_balance) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'finalization_date' AS column_name, count(*) AS rows, count(*) - count(finalization_date) AS nulls, count(DISTINCT finalization_date) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'is_finalized' AS column_name, count(*) AS rows, count(*) - count(is_finalized) AS nulls, count(DISTINCT is_finalized) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'customer_transactions' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM customer_transactions
UNION ALL
SELECT 'purchase_orders' AS table_name, 'purchase_order_id' AS column_name, count(*) AS rows, count(*) - count(purchase_order_id) AS nulls, count(DISTINCT purchase_order_id) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls, count(DISTINCT supplier_id) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_date' AS column_name, count(*) AS rows, count(*) - count(order_date) AS nulls, count(DISTINCT order_date) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'delivery_method_id' AS column_name, count(*) AS rows, count(*) - count(delivery_method_id) AS nulls, count(DISTINCT delivery_method_id) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'contact_person_id' AS column_name, count(*) AS rows, count(*) - count(contact_person_id) AS nulls, count(DISTINCT contact_person_id) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'expected_delivery_date' AS column_name, count(*) AS rows, count(*) - count(expected_delivery_date) AS nulls, count(DISTINCT expected_delivery_date) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'supplier_reference' AS column_name, count(*) AS rows, count(*) - count(supplier_reference) AS nulls, count(DISTINCT supplier_reference) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'is_order_finalized' AS column_name, count(*) AS rows, count(*) - count(is_order_finalized) AS nulls, count(DISTINCT is_order_finalized) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'comments' AS column_name, count(*) AS rows, count(*) - count(comments) AS nulls, count(DISTINCT comments) AS distinct_values FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'last_edited_when' AS column_name, count(*) AS rows, count(*) - count(last_edited_when) AS nulls, count(DISTINCT last_edited_when) AS distinct_values FROM purchase_orders
