"""Every job returns exactly its documented columns and types."""

import pytest

from ledgerline import jobs

# Output columns of each job, as "name type" in order.
COLUMNS = {
    "payment_allocation": "charge_id bigint, payment_id bigint, customer_id bigint, amount decimal(18,2)",
    "backorder_chains": "first_order_id bigint, last_order_id bigint, orders bigint, first_order_date date, last_order_date date, picked_when timestamp_ntz",
    "delivery_promises": "order_line_id bigint, order_id bigint, stock_item_id bigint, waiting_units int, promised_date date",
    "purchase_margins": "purchase_order_line_id bigint, stock_item_id bigint, order_date date, unit_price decimal(18,2), last_sale_date date, last_sale_price decimal(18,2), expected_margin decimal(38,2)",
    "customer_master": "customer_id bigint, master_customer_id bigint, group_size bigint",
    "customer_buying_periods": "customer_id bigint, period_start date, period_end date, orders bigint, pause_days int, is_open boolean",
    "item_demand_forecast": "stock_item_id bigint, month_start date, units bigint, forecast_units double",
    "sales_cube": "month_start date, customer_category string, brand string, all_months boolean, all_categories boolean, all_brands boolean, units bigint, revenue decimal(38,2), customers bigint",
    "monthly_business_report": "month_start date, orders bigint, order_value decimal(38,2), invoices bigint, revenue decimal(38,2), payments decimal(38,2), purchase_orders bigint, purchase_value decimal(38,2)",
    "customer_statements": "account_id bigint, month_start date, account_name string, opening_balance decimal(38,2), charges decimal(38,2), payments decimal(38,2), closing_balance decimal(38,2)",
    "uninvoiced_orders_stream": "order_id bigint, customer_id bigint, order_date date, deadline timestamp_ntz",
    "supplier_scorecard": "supplier_id bigint, supplier_name string, purchase_orders bigint, lines bigint, fill_rate double, mean_lead_days double, late_lines bigint",
    "invoice_ledger_reconciliation": "invoice_id bigint, is_known boolean, lines_amount decimal(38,2), ledger_amount decimal(38,2), difference decimal(38,2)",
    "order_to_cash": "order_id bigint, customer_id bigint, order_date date, picked_date date, invoiced_date date, delivered_date date, settled_date date, days_to_settle int",
    "item_stock_movements": "stock_item_id bigint, month_start date, received_units bigint, sold_units bigint, change_to_date bigint",
    "items_bought_together": "item_a bigint, item_b bigint, orders_together bigint, orders_a bigint, orders_b bigint, lift double",
    "supplier_delivery_delays": "supplier_id bigint, supplier_name string, overdue_orders bigint, oldest_expected_date date, max_days_overdue int",
    "salesperson_customer_retention": "month_start date, salesperson_person_id bigint, customers bigint, retained_customers bigint, retention_rate decimal(9,4)",
    "customer_credit_exposure": "customer_id bigint, customer_name string, credit_limit decimal(18,2), open_balance decimal(28,2), over_limit decimal(28,2), open_transactions bigint",
    "monthly_pick_shortfall": "month_start date, lines bigint, ordered_units bigint, picked_units bigint, short_lines bigint, fill_rate decimal(9,4)",
    "item_monthly_profit": "stock_item_id bigint, stock_item_name string, month_start date, units bigint, sales_value decimal(28,2), profit decimal(28,2), margin decimal(9,4)",
    "approx_distinct_buyers_per_item": "stock_item_id bigint, estimated_buyers double",
    "approx_invoice_total_quantiles": "month_start date, invoices bigint, median_total decimal(38,2), p90_total decimal(38,2)",
    "approx_top_items_per_month": "month_start date, stock_item_id bigint, estimated_units double",
    "cheapest_items": "stock_item_id bigint, stock_item_name string, unit_price decimal(18,2)",
    "column_null_profile": "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint",
    "country_codes": "country_id bigint, country_name string, code string",
    "customer_addresses": "customer_id bigint, customer_name string, address_column string, address_line string",
    "customer_balance_stream": "customer_id bigint, transactions bigint, total_amount decimal(28,2), outstanding decimal(28,2), last_transaction_date date",
    "customer_revenue_month_pivot": "customer_id bigint, customer_name string, m01 decimal(38,2), m02 decimal(38,2), m03 decimal(38,2), m04 decimal(38,2), m05 decimal(38,2), m06 decimal(38,2), m07 decimal(38,2), m08 decimal(38,2), m09 decimal(38,2), m10 decimal(38,2), m11 decimal(38,2), m12 decimal(38,2)",
    "customer_running_balance": "customer_transaction_id bigint, customer_id bigint, transaction_date date, transaction_amount decimal(18,2), running_balance decimal(28,2)",
    "customer_top_item_prices": "customer_id bigint, customer_name string, stock_item_id bigint, unit_price decimal(18,2), invoice_date date",
    "customer_top_price_levels": "customer_id bigint, customer_name string, stock_item_id bigint, unit_price decimal(18,2), invoice_date date",
    "finalized_deliveries": "purchase_order_id bigint, supplier_id bigint, order_date date, delivery_method_id bigint, delivery_method_name string, contact_person_id bigint, expected_delivery_date date, supplier_reference string, is_order_finalized boolean, supplier_name string",
    "finalized_delivery_contacts": "purchase_order_id bigint, delivery_method_name string, expected_delivery_date date, supplier_name string, contact_person_id bigint, contact_full_name string",
    "high_revenue_months": "year int, month int, revenue decimal(38,2)",
    "high_revenue_months_filled": "year int, month int, revenue decimal(38,2)",
    "idle_salespeople": "person_id bigint, full_name string",
    "idle_salespeople_not_in": "person_id bigint, full_name string",
    "invoice_revenue_stream": "month_start date, lines bigint, revenue decimal(38,2)",
    "invoice_sales_fact": "invoice_line_id bigint, invoice_id bigint, invoice_date date, invoice_month date, customer_id bigint, customer_name string, salesperson_person_id bigint, stock_item_id bigint, stock_item_name string, quantity int, unit_price decimal(18,2), line_amount decimal(29,2)",
    "invoice_totals": "invoice_id bigint, invoice_date date, customer_id bigint, salesperson_person_id bigint, lines bigint, units bigint, invoice_total decimal(38,2)",
    "invoice_vs_picked": "invoice_id bigint, invoice_date date, salesperson_name string, invoice_total decimal(38,2), picked_total decimal(38,2)",
    "invoices_without_lines": "invoice_id bigint, customer_id bigint, order_id bigint, invoice_date date",
    "item_buyers": "customer_id bigint, customer_name string, phone_number string",
    "item_month_over_month": "stock_item_id bigint, month_start date, units bigint, prev_month_units bigint, change bigint",
    "item_units_stream": "month_start date, stock_item_id bigint, lines bigint, units bigint",
    "item_window_profile": "stock_item_id bigint, stock_item_name string, brand string, unit_price decimal(18,2), letter_row_number int, total_count bigint, letter_count bigint, next_item_id bigint, prev_item_id bigint, prev2_item_name string, weight_group int",
    "items_by_name": "stock_item_id bigint, stock_item_name string",
    "key_conflicts": "table_name string, key_value bigint, n_rows bigint, n_versions bigint",
    "last_order_per_customer": "customer_id bigint, customer_name string, order_id bigint, order_date date, lines bigint, order_value decimal(38,2)",
    "last_sale_per_salesperson": "person_id bigint, full_name string, customer_id bigint, customer_name string, invoice_date date, invoice_total decimal(38,2)",
    "late_arrivals": "table_name string, delay_days int, rows bigint",
    "latest_orders": "order_id bigint, order_date date, customer_id bigint, customer_name string, phone_number string, salesperson_person_id bigint, picked_by_person_id bigint, expected_delivery_date date, picking_completed_when timestamp_ntz",
    "latest_orders_with_salesperson": "order_id bigint, order_date date, customer_id bigint, customer_name string, phone_number string, salesperson_person_id bigint, salesperson_full_name string",
    "load_wholesale_tables": "table_name string, rows_read bigint, rows_kept bigint",
    "low_volume_items": "year int, month int, stock_item_name string, revenue decimal(38,2), first_sale_date date, units bigint",
    "low_volume_items_filled": "year int, month int, stock_item_name string, revenue decimal(38,2), first_sale_date date, units bigint",
    "month_of_year_totals": "month int, transaction_total decimal(28,2), avg_unit_price decimal(22,6)",
    "monthly_customer_pivot": "month_start_text string, label_1 bigint, label_2 bigint, label_3 bigint, label_4 bigint, label_5 bigint",
    "monthly_price_and_revenue": "year int, month int, avg_unit_price decimal(22,6), revenue decimal(38,2)",
    "monthly_top_items": "month int, month_name string, item_rank int, stock_item_name string, units bigint",
    "order_calendar": "order_id bigint, order_date_text string, month_name string, quarter int, year_third int, customer_name string",
    "order_calendar_page": "order_id bigint, order_date_text string, month_name string, quarter int, year_third int, customer_name string",
    "order_sales_fact": "order_line_id bigint, order_id bigint, order_date date, order_month date, order_is_picked boolean, customer_id bigint, customer_name string, delivery_city_id bigint, stock_item_id bigint, stock_item_name string, quantity int, picked_quantity int, unit_price decimal(18,2), line_amount decimal(29,2), picked_amount decimal(29,2)",
    "orders_without_lines": "order_id bigint, customer_id bigint, order_date date",
    "orphan_invoice_lines": "invoice_line_id bigint, invoice_id bigint, stock_item_id bigint, reason string",
    "orphan_order_lines": "order_line_id bigint, order_id bigint, stock_item_id bigint, reason string",
    "picked_order_lines": "order_id bigint, customer_id bigint, salesperson_person_id bigint, picked_by_person_id bigint, contact_person_id bigint, backorder_order_id bigint, order_date date, expected_delivery_date date, customer_purchase_order_number string, is_undersupply_backordered boolean, comments string, order_picking_completed_when timestamp_ntz, order_last_edited_when timestamp_ntz, order_line_id bigint, stock_item_id bigint, description string, package_type_id bigint, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3), picked_quantity int, line_picking_completed_when timestamp_ntz, line_last_edited_when timestamp_ntz",
    "premium_item_cities": "city_id bigint, city_name string, picked_by_person_id bigint, picker_name string",
    "purchase_order_contacts": "purchase_order_id bigint, delivery_method_name string, order_date date, expected_delivery_date date, supplier_name string, contact_person_id bigint, contact_full_name string",
    "running_revenue_join": "invoice_id bigint, customer_name string, invoice_date date, invoice_total decimal(38,2), cumulative_total decimal(38,2)",
    "running_revenue_window": "invoice_id bigint, customer_name string, invoice_date date, invoice_total decimal(38,2), cumulative_total decimal(38,2)",
    "salesperson_monthly_ranking": "month_start date, salesperson_person_id bigint, full_name string, revenue decimal(38,2), sales_rank int",
    "suppliers_without_orders": "supplier_id bigint, supplier_name string",
    "top_transaction_customers": "customer_id bigint, customer_name string, customer_category string, phone_number string, delivery_city_id bigint",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_and_types(spark, root, name):
    df = getattr(jobs, name)(spark, f"{root}/sf0.001")
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == COLUMNS[name]


def test_every_job_has_columns_or_is_open():
    open_shape = {"customer_label_pivot_all", "invoice_revenue_stream_watermarked"}
    names = {n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(jobs, n).__module__ == jobs.__name__}
    assert names - set(COLUMNS) == open_shape
