"""One entry point per report: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables of ``tables_dir`` and runs its report with the
standard parameters.  Jobs that write tables (loading, fact tables, quarantine,
streams) return the written result read back; all but the quarantine write into ``target_dir``.
Given the same folder again they replace what an earlier run wrote, or, for
streams, go on from there; by default it is a fresh folder under the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import (
    approx, catalog, customers, facts, finance, flows, forecast, ledger, management, orders, people, purchasing, quality, sales)
from ledgerline.session import new_run_dir
from ledgerline.sources import load_tables
from ledgerline.sources.loader import load_wholesale_tables as _load
from ledgerline.streaming import aggregates, fulfilment, lateness
from ledgerline.streaming.aggregates import StreamResult, read_result, run_upsert
from ledgerline.streaming.sources import table_stream


def _t(spark: SparkSession, tables_dir: str):
    return load_tables(spark, tables_dir)


# catalogue
def items_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock items whose name contains ``contains`` or begins with ``prefix``.

    Standard parameters: contains 'urgent', prefix 'Animal'.
    """
    return catalog.items_by_name(_t(spark, tables_dir))


def cheapest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock item at the lowest non-null unit price (all ties)."""
    return catalog.cheapest_items(_t(spark, tables_dir))


def item_window_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock item's position and neighbours by name, letter counts and weight tile."""
    return catalog.item_window_profile(_t(spark, tables_dir))


def country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's letter code and numeric code as separate rows, letter code first."""
    return catalog.country_codes(_t(spark, tables_dir))


# purchasing and staff
def suppliers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers that appear on no purchase order. Columns: supplier_id, supplier_name."""
    return purchasing.suppliers_without_orders(_t(spark, tables_dir))


def finalized_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalized purchase orders expected in a date range by chosen delivery methods.

    Standard parameters: January 2013, 'Air Freight' and 'Refrigerated Air Freight'.
    """
    return purchasing.finalized_deliveries(_t(spark, tables_dir))


def purchase_order_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase order with a known delivery method, with supplier and contact names."""
    return purchasing.purchase_order_contacts(_t(spark, tables_dir))


def finalized_delivery_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finalized-deliveries selection shown with method, supplier and contact names.

    Standard parameters: January 2013, 'Air Freight' and 'Refrigerated Air Freight'.
    """
    return purchasing.finalized_delivery_contacts(_t(spark, tables_dir))


def idle_salespeople(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople with no invoice on ``day`` (NOT EXISTS rules: null salespeople exclude no one).

    Standard parameter: 2015-07-04.
    """
    return people.idle_salespeople(_t(spark, tables_dir))


def idle_salespeople_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople whose id is NOT IN the day's invoice salespeople, with SQL's null rules.

    Standard parameter: 2015-07-04.
    """
    return people.idle_salespeople_not_in(_t(spark, tables_dir))


# orders
def picked_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked order lines that are dear or large, with every column of the line and its order.

    Standard parameters: price above 100 or quantity above 20.
    """
    return orders.picked_order_lines(_t(spark, tables_dir))


def order_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a picked dear or large line, with calendar attributes of the order date.

    Standard parameters: price above 100 or quantity above 20.
    """
    return orders.order_calendar(_t(spark, tables_dir))


def order_calendar_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of the order calendar in report order.

    Standard parameters: skip 1000 rows, return 100.
    """
    return orders.order_calendar_page(_t(spark, tables_dir))


def latest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` newest orders of known customers (ties: larger order id first).

    Standard parameter: the 10 newest.
    """
    return orders.latest_orders(_t(spark, tables_dir))


def latest_orders_with_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest orders with the name of the salesperson who took them.

    Standard parameter: the 10 newest.
    """
    return orders.latest_orders_with_salesperson(_t(spark, tables_dir))


def item_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known customers who ordered the item called ``name``.

    Standard parameter: the item named 'Ceramic mug (Yellow) el-217'.
    """
    return orders.item_buyers(_t(spark, tables_dir))


def premium_item_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery cities and pickers of orders holding one of the ``n`` dearest items, ties included.

    Standard parameter: the 3 dearest items.
    """
    return orders.premium_item_cities(_t(spark, tables_dir))


def last_order_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known customer's latest order (ties: larger id) with its line count and value."""
    return orders.last_order_per_customer(_t(spark, tables_dir))


def orders_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales orders with no order line. Columns: order_id, customer_id, order_date."""
    return orders.orders_without_lines(_t(spark, tables_dir))


# customers
def customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null address line of customers whose name begins with ``prefix``, one per row.

    Standard parameter: prefix 'Quillfeather Toys'.
    """
    return customers.customer_addresses(_t(spark, tables_dir))


def customer_top_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase at one of the customer's ``n`` highest distinct prices.

    Standard parameter: the 2 highest price levels.
    """
    return customers.customer_top_price_levels(_t(spark, tables_dir))


def customer_top_item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's purchases of its ``n`` dearest distinct (item, price) pairs, ties cut.

    Standard parameter: the 2 dearest pairs.
    """
    return customers.customer_top_item_prices(_t(spark, tables_dir))


def monthly_customer_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice counts per month for five customer labels, one column per label.

    Standard parameters: customers 2 to 6 and their labels.
    """
    return customers.monthly_customer_pivot(_t(spark, tables_dir))


def customer_label_pivot_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice counts per month for every customer label, one row per month and label."""
    return customers.customer_label_pivot_all(_t(spark, tables_dir))


def customer_revenue_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known customer with lines invoiced in ``year``: revenue of each month as m01..m12.

    Standard parameter: year 2015.
    """
    return customers.customer_revenue_month_pivot(_t(spark, tables_dir))


# invoiced sales
def invoices_without_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices with no invoice line. Columns: invoice_id, customer_id, order_id, invoice_date."""
    return sales.invoices_without_lines(_t(spark, tables_dir))


def invoice_vs_picked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices above ``threshold`` with salesperson, total and the picked value of their order.

    Standard parameter: invoices above 27000.
    """
    return sales.invoice_vs_picked(_t(spark, tables_dir))


def top_transaction_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers owning one of the ``n`` largest transactions (ties: smaller id).

    Standard parameter: the 5 largest transactions.
    """
    return sales.top_transaction_customers(_t(spark, tables_dir))


def month_of_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month number (years merged): transaction total and mean order-line price."""
    return sales.month_of_year_totals(_t(spark, tables_dir))


def high_revenue_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, month) whose invoiced revenue is strictly above ``threshold``; sorted by year.

    Standard parameter: revenue above 4600000.
    """
    return sales.high_revenue_months(_t(spark, tables_dir))


def high_revenue_months_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-revenue months plus a zero row for every month of the range without any sales.

    Standard parameters: revenue above 4600000, months 2013-01 to 2016-12.
    """
    return sales.high_revenue_months_filled(_t(spark, tables_dir))


def low_volume_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, month, item name) groups that sold strictly fewer than ``units``.

    Standard parameter: fewer than 50 units.
    """
    return sales.low_volume_items(_t(spark, tables_dir))


def low_volume_items_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-volume rows plus one empty row per month of the range without any sales.

    Standard parameters: fewer than 50 units, months 2013-01 to 2016-12.
    """
    return sales.low_volume_items_filled(_t(spark, tables_dir))


def monthly_price_and_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month: mean invoiced unit price (6 places, half up) and revenue."""
    return sales.monthly_price_and_revenue(_t(spark, tables_dir))


def running_revenue_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices since ``since`` with their total and the revenue accumulated through their month.

    Standard parameter: invoices since 2015-01-01.
    """
    return sales.running_revenue_join(_t(spark, tables_dir))


def running_revenue_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`running_revenue_join`, but accumulating over invoices of known customers only.

    Standard parameter: invoices since 2015-01-01.
    """
    return sales.running_revenue_window(_t(spark, tables_dir))


def monthly_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month of ``year``, the ``n`` item names with most units (ties: name ascending).

    Standard parameters: year 2016, top 2.
    """
    return sales.monthly_top_items(_t(spark, tables_dir))


def last_sale_per_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's latest invoice with lines (ties: larger id), with customer and total."""
    return sales.last_sale_per_salesperson(_t(spark, tables_dir))


def salesperson_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople ranked by revenue within each month; equal revenue shares a rank."""
    return sales.salesperson_monthly_ranking(_t(spark, tables_dir))


def customer_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its customer's running total (order: date, then id)."""
    return sales.customer_running_balance(_t(spark, tables_dir))


def item_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per item and month beside the same item's units in the previous calendar month."""
    return sales.item_month_over_month(_t(spark, tables_dir))


# estimates
def approx_distinct_buyers_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct invoiced customers per stock item (HyperLogLog++)."""
    return approx.approx_distinct_buyers_per_item(_t(spark, tables_dir))


def approx_invoice_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: the number of invoices with an amount and estimated median and 90th percentile totals."""
    return approx.approx_invoice_total_quantiles(_t(spark, tables_dir))


def approx_top_items_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the stock items holding at least ``share`` of the units invoiced."""
    return approx.approx_top_items_per_month(_t(spark, tables_dir))


# data quality
def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier values carried by two or more rows, per table."""
    return quality.key_conflicts(_t(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every declared column of the twelve tables."""
    return quality.column_null_profile(_t(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (fact table, whole days between business date and arrival)."""
    return quality.late_arrivals(_t(spark, tables_dir))


def _split_lines(spark, tables_dir, flagged: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Write flagged lines once, partitioned into quarantine and clean folders; return the orphans."""
    out = new_run_dir(spark, name)
    status = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("clean"))
    flagged.withColumn("line_status", status).write.mode("overwrite").partitionBy("line_status").parquet(out)
    return spark.read.parquet(out).where(F.col("line_status") == "quarantine").select(*cols)


def orphan_order_lines(spark, tables_dir):
    """Writes quarantine (orphans, all columns) and clean lines; returns the orphans."""
    t = _t(spark, tables_dir)
    return _split_lines(spark, tables_dir, quality.flag_order_line_orphans(t), "order-lines",
                        ["order_line_id", "order_id", "stock_item_id", "reason"])


def orphan_invoice_lines(spark, tables_dir):
    """Writes quarantine (orphans, all columns) and clean lines; returns the orphans."""
    t = _t(spark, tables_dir)
    return _split_lines(spark, tables_dir, quality.flag_invoice_line_orphans(t), "invoice-lines",
                        ["invoice_line_id", "invoice_id", "stock_item_id", "reason"])


# written tables
def load_wholesale_tables(spark, tables_dir, target_dir=None):
    """Loads the twelve tables into typed, de-duplicated tables; returns the row counts."""
    return _load(spark, tables_dir, target_dir or new_run_dir(spark, "typed-tables"))


def invoice_sales_fact(spark, tables_dir, target_dir=None, months=None):
    """Writes the invoiced-sales fact table partitioned by month, or only ``months`` of it, and returns it."""
    out = target_dir or new_run_dir(spark, "invoice-sales-fact")
    built = facts.invoice_sales_fact(_t(spark, tables_dir), months, dealt=True)
    facts.write_by_month(built, out, "invoice_month", "invoice_line_id", months, dealt=True)
    return spark.read.parquet(out).select(*built.columns)


def order_sales_fact(spark, tables_dir, target_dir=None, months=None):
    """Writes the ordered-sales fact table partitioned by month, or only ``months`` of it, and returns it."""
    out = target_dir or new_run_dir(spark, "order-sales-fact")
    built = facts.order_sales_fact(_t(spark, tables_dir), months, dealt=True)
    facts.write_by_month(built, out, "order_month", "order_line_id", months, dealt=True)
    return spark.read.parquet(out).select(*built.columns)


def invoice_totals(spark, tables_dir, target_dir=None):
    """Writes the invoice totals table for reuse and returns it."""
    out = target_dir or new_run_dir(spark, "invoice-totals")
    facts.write_table(facts.invoice_totals(_t(spark, tables_dir)), out)
    return spark.read.parquet(out)


# streams: each job runs its stream over the table's files until caught up
# and returns the upserted result table.
def _run_stream(spark, name, updates, keys, finish, target_dir):
    base = target_dir or new_run_dir(spark, name)
    result = StreamResult(checkpoint=f"{base}/checkpoint", table=f"{base}/table", keys=keys)
    run_upsert(updates, result).awaitTermination()
    return finish(read_result(spark, result, updates))


def invoice_revenue_stream(spark, tables_dir, target_dir=None):
    """Streams invoice lines into monthly revenue (each line id once) and returns the month table."""
    updates = aggregates.invoice_revenue_updates(table_stream(spark, tables_dir, "invoice_lines"),
                                                 _t(spark, tables_dir).invoices)
    return _run_stream(spark, "invoice-revenue-stream", updates, ["month_start"],
                       aggregates.invoice_revenue_table, target_dir)


def customer_balance_stream(spark, tables_dir, target_dir=None):
    """Streams customer transactions into per-customer balances and returns the balance table."""
    updates = aggregates.customer_balance_updates(table_stream(spark, tables_dir, "customer_transactions"))
    return _run_stream(spark, "customer-balance-stream", updates, ["customer_id"],
                       aggregates.customer_balance_table, target_dir)


def item_units_stream(spark, tables_dir, target_dir=None):
    """Streams order lines into units per order month and item and returns the result table."""
    updates = aggregates.item_units_updates(table_stream(spark, tables_dir, "order_lines"),
                                            _t(spark, tables_dir).sales_orders)
    return _run_stream(spark, "item-units-stream", updates, ["month_start", "stock_item_id"],
                       aggregates.item_units_table, target_dir)


def invoice_revenue_stream_watermarked(spark, tables_dir, lateness_days: int = 31, target_dir=None):
    """Streams monthly revenue, closing each month 31 days after it ends; late lines are set aside."""
    base = target_dir or new_run_dir(spark, "invoice-revenue-watermarked")
    classified = lateness.classify_lines(table_stream(spark, tables_dir, "invoice_lines"),
                                         _t(spark, tables_dir).invoices, lateness_days)
    lateness.run_revenue_with_lateness(classified, f"{base}/months", f"{base}/late_lines",
                                       f"{base}/checkpoint").awaitTermination()
    return lateness.read_months(spark, f"{base}/months", f"{base}/late_lines")


# receivables, fulfilment and margins
def customer_credit_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose open balance exceeds their credit limit."""
    return finance.customer_credit_exposure(_t(spark, tables_dir))


def monthly_pick_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order month, how much of what was ordered on picked orders was picked."""
    return finance.monthly_pick_shortfall(_t(spark, tables_dir))


def item_monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock item and invoice month: invoiced units, sales value, profit and margin."""
    return finance.item_monthly_profit(_t(spark, tables_dir))



def salesperson_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per salesperson and month, customers invoiced and how many were also invoiced the month before."""
    return finance.salesperson_customer_retention(_t(spark, tables_dir))


def supplier_delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, purchase orders still not finalized after their expected delivery date.

    Measured on the newest purchase order date in the table.
    """
    return purchasing.supplier_delivery_delays(_t(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supplier with its fill rate, lead time and late lines."""
    return purchasing.supplier_scorecard(_t(spark, tables_dir))


# goods and money across tables
def invoice_ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's line total beside the amount booked in the customer ledger."""
    return flows.invoice_ledger_reconciliation(_t(spark, tables_dir))


def order_to_cash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales order with the dates of picking, invoicing, delivery and settlement."""
    return flows.order_to_cash(_t(spark, tables_dir))


def item_stock_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock item and month, units received and sold and the change since the first movement."""
    return flows.item_stock_movements(_t(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stock items in the same orders, with how much more often than by chance."""
    return flows.items_bought_together(_t(spark, tables_dir))


def payment_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges beside the payments that settle them, oldest first."""
    return ledger.payment_allocation(_t(spark, tables_dir))


def backorder_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales orders followed through their backorders to the last one."""
    return orders.backorder_chains(_t(spark, tables_dir))


def delivery_promises(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting order lines with the date by which incoming purchases cover them."""
    return purchasing.delivery_promises(_t(spark, tables_dir))


def purchase_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase order lines beside the price at which their item last sold."""
    return purchasing.purchase_margins(_t(spark, tables_dir))


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped with their likely duplicates in the same city."""
    return customers.customer_master(_t(spark, tables_dir))


def customer_buying_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders as periods parted by long pauses.

    Standard parameter: pauses of more than 90 days.
    """
    return orders.customer_buying_periods(_t(spark, tables_dir))


def item_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the units of each stock item for the next month and the last three."""
    return forecast.item_demand_forecast(_t(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced sales by month, customer category and brand, with all subtotals."""
    return management.sales_cube(_t(spark, tables_dir))


def monthly_business_report(spark, tables_dir, target_dir=None, totals_dir=None):
    """Stores the invoice totals, writes the monthly report from them and returns it.

    The totals stay in ``totals_dir`` for other reports; each folder's earlier contents are replaced.
    """
    totals = invoice_totals(spark, tables_dir, totals_dir)
    out = target_dir or new_run_dir(spark, "monthly-business-report")
    facts.write_table(management.monthly_business_report(_t(spark, tables_dir), totals), out)
    return spark.read.parquet(out)


def customer_statements(spark, tables_dir, target_dir=None):
    """Writes the monthly account statements, a folder for each month, and returns them; earlier ones are replaced."""
    out = target_dir or new_run_dir(spark, "customer-statements")
    built = ledger.customer_statements(_t(spark, tables_dir))
    facts.replace_by_month(built, out, "month_start", "account_id")
    return spark.read.schema(built.schema).parquet(out).select(*built.columns)


def uninvoiced_orders_stream(spark, tables_dir, target_dir=None):
    """Streams orders and invoices and returns the orders that had no invoice 14 days after they arrived."""
    updates = fulfilment.order_invoice_updates(table_stream(spark, tables_dir, "sales_orders"), table_stream(spark, tables_dir, "invoices"))
    return _run_stream(spark, "uninvoiced-orders-stream", updates, ["order_id"], fulfilment.uninvoiced_orders, target_dir)
