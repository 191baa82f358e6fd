"""Invoiced sales reports: monthly revenue, running totals, rankings and item volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import line_amount, month_name_ru, month_start, sum_or_zero
from ledgerline.operators.ranking import latest_per_group, top_n, top_n_per_group
from ledgerline.operators.running import cumulative_by_period, running_sum_within
from ledgerline.plans.calendar_months import month_range
from ledgerline.plans.common import (
    distinct_transactions, in_year, invoice_line_rollup, invoices_with_totals, mean_price, order_line_rollup,
    sales_lines)
from ledgerline.sources import Tables


# --- monthly revenue -------------------------------------------------------

def _monthly_revenue(t: Tables) -> DataFrame:
    """(year, month, revenue, lines) over invoices that have lines.

    Lines are totalled per invoice first, so only one row per invoice meets
    the invoice table in the join.
    """
    per_invoice = invoices_with_totals(t, "invoice_date")
    return per_invoice.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")) \
        .agg(F.sum("invoice_total").alias("revenue"), F.sum("lines").alias("lines"),
             F.sum("price_sum").alias("price_sum"), F.sum("price_count").alias("price_count"))


def high_revenue_months(t: Tables, threshold=4600000) -> DataFrame:
    """(year, month) whose invoiced revenue is strictly above ``threshold``; sorted by year."""
    monthly = _monthly_revenue(t)
    return (monthly.where(F.col("revenue") > F.lit(threshold))
                   .orderBy("year")
                   .select("year", "month", "revenue"))


def high_revenue_months_filled(t: Tables, threshold=4600000, start_month="2013-01",
                               end_month="2016-12") -> DataFrame:
    """High-revenue months plus a zero row for every month of the range without any sales."""
    months = month_range(t.spark, start_month, end_month).select("year", "month")
    every = _monthly_revenue(t).select("year", "month", "revenue", "lines").join(months, ["year", "month"], "full")
    unsold = F.col("lines").isNull()
    return every.where(unsold | (F.col("revenue") > F.lit(threshold))).select(
        "year", "month", F.when(unsold, F.lit(0)).otherwise(F.col("revenue")).cast("decimal(38,2)").alias("revenue")) \
        .orderBy("year", "month")


def monthly_price_and_revenue(t: Tables) -> DataFrame:
    """Per year and month: mean invoiced unit price (6 places, half up) and revenue."""
    monthly = _monthly_revenue(t)
    return monthly.select("year", "month", mean_price("price_sum", "price_count").alias("avg_unit_price"),
                          "revenue").orderBy("year", "month")


def month_of_year_totals(t: Tables) -> DataFrame:
    """Per month number (years merged): transaction total and mean order-line price.

    Each invoiced transaction is matched to its invoice and then to every
    line of the invoice's order, so a transaction counts once per line.  The
    order lines are rolled up per order before the join (count and price
    sums), which gives the same totals without multiplying rows.
    """
    transactions = distinct_transactions(t, "invoice_id", "transaction_date", "transaction_amount") \
        .where(F.col("invoice_id").isNotNull())
    invoices = t.invoices.select("invoice_id", "order_id").where(F.col("order_id").isNotNull())
    orders = order_line_rollup(t).select("order_id", "lines", "price_sum", "price_count")
    joined = transactions.join(invoices, "invoice_id", "inner").join(orders, "order_id", "inner")
    monthly = joined.groupBy(F.month("transaction_date").alias("month")).agg(
        F.sum(F.col("transaction_amount") * F.col("lines")).alias("transaction_total"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"))
    return monthly.select(
        "month",
        F.col("transaction_total").cast("decimal(28,2)").alias("transaction_total"),
        mean_price("price_sum", "price_count").alias("avg_unit_price")).orderBy("month")


# --- item volumes ----------------------------------------------------------

def _item_month_sales(t: Tables) -> DataFrame:
    """Distinct lines with known invoice and item, grouped by (year, month, stored item name)."""
    rows = sales_lines(t, "stock_item_id", "quantity", "unit_price") \
        .join(t.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id", "inner")
    return rows.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month"),
                        "stock_item_name").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"),
        F.min("invoice_date").alias("first_sale_date"),
        F.sum("quantity").alias("units"))


def low_volume_items(t: Tables, units: int = 50) -> DataFrame:
    """(year, month, item name) groups that sold strictly fewer than ``units``."""
    return _item_month_sales(t).where(F.col("units") < F.lit(units)) \
        .select("year", "month", "stock_item_name", "revenue", "first_sale_date", "units")


def low_volume_items_filled(t: Tables, units: int = 50, start_month="2013-01",
                            end_month="2016-12") -> DataFrame:
    """Low-volume rows plus one empty row per month of the range without any sales.

    The months meet the sales per month and item name, at most one row for each
    catalogue entry and month, so the lines are read once.
    """
    months = month_range(t.spark, start_month, end_month).select("year", "month")
    every = _item_month_sales(t).join(months, ["year", "month"], "full")
    unsold = F.col("first_sale_date").isNull()  # every invoice has a date
    return every.where(unsold | (F.col("units") < F.lit(units))).select(
        "year", "month", "stock_item_name",
        F.when(unsold, F.lit(0)).otherwise(F.col("revenue")).cast("decimal(38,2)").alias("revenue"), "first_sale_date",
        F.when(unsold, F.lit(0)).otherwise(F.col("units")).cast("bigint").alias("units"))


def monthly_top_items(t: Tables, year: int = 2016, n: int = 2) -> DataFrame:
    """For each month of ``year``, the ``n`` item names with most units (ties: name ascending)."""
    rows = sales_lines(t, "stock_item_id", "quantity", invoice_filter=in_year("invoice_date", year)) \
        .join(t.stock_items.select("stock_item_id", "stock_item_name"), "stock_item_id", "inner")
    units = rows.groupBy(F.month("invoice_date").alias("month"), "stock_item_name") \
        .agg(F.sum("quantity").alias("units"))
    ranked = top_n_per_group(units, ["month"], [F.col("units").desc(), F.col("stock_item_name")], n,
                             mode="exact", rank_col="item_rank")
    return (ranked.select("month", month_name_ru(F.make_date(F.lit(year), F.col("month"), F.lit(1)))
                          .alias("month_name"),
                          F.col("item_rank").cast("int").alias("item_rank"), "stock_item_name", "units")
                  .orderBy("month", "item_rank"))


def item_month_over_month(t: Tables) -> DataFrame:
    """Units per item and month beside the same item's units in the previous calendar month.

    The previous month is an equi-join on (item, month - 1), so a gap gives
    null rather than an older month's value.
    """
    rows = sales_lines(t, "stock_item_id", "quantity")
    monthly = rows.groupBy("stock_item_id", month_start(F.col("invoice_date")).alias("month_start")) \
        .agg(F.sum("quantity").alias("units"))
    previous = monthly.select("stock_item_id",
                              F.add_months("month_start", 1).alias("month_start"),
                              F.col("units").alias("prev_month_units"))
    return (monthly.join(previous, ["stock_item_id", "month_start"], "left")
                   .select("stock_item_id", "month_start", "units", "prev_month_units",
                           (F.col("units") - F.col("prev_month_units")).alias("change")))


# --- per invoice -----------------------------------------------------------

def invoices_without_lines(t: Tables) -> DataFrame:
    """Invoices with no invoice line.  Columns: invoice_id, customer_id, order_id, invoice_date."""
    return t.invoices.select("invoice_id", "customer_id", "order_id", "invoice_date") \
        .join(t.invoice_lines.select("invoice_id"), "invoice_id", "left_anti")


def invoice_vs_picked(t: Tables, threshold=27000) -> DataFrame:
    """Invoices above ``threshold`` with salesperson, total and the picked value of their order.

    picked_total is the sum of picked quantity x price over the lines of the
    invoice's order when that order is picked, otherwise null.  Only the
    orders of the selected invoices are rolled up.
    """
    large = invoices_with_totals(t, "invoice_date", "salesperson_person_id", "order_id") \
        .where(F.col("invoice_total") > F.lit(threshold))
    picked_orders = t.sales_orders.where(F.col("picking_completed_when").isNotNull()).select("order_id") \
        .join(large.select("order_id"), "order_id", "left_semi")
    lines = t.order_lines.join(picked_orders, "order_id", "left_semi")
    picked = order_line_rollup(t, lines).select("order_id", F.col("picked_value").alias("picked_total"))
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"),
                             F.col("full_name").alias("salesperson_name"))
    return (large.join(people, "salesperson_person_id", "left")
                 .join(picked, "order_id", "left")
                 .orderBy(F.col("invoice_total").desc(), "invoice_id")
                 .select("invoice_id", "invoice_date", "salesperson_name", "invoice_total", "picked_total"))


def _running_revenue(t: Tables, since, customers_first: bool, stored_totals: DataFrame | None = None) -> DataFrame:
    """Shared plan of the two running-revenue reports.

    Invoice totals come from the line rollup restricted to the selected
    invoices; they are summed per month, the running sum runs over those
    month rows only (one per calendar month), and the small month table is
    broadcast back to the invoices.  ``customers_first`` decides whether
    invoices of unknown customers count in the month totals.
    """
    since = since if isinstance(since, dt.date) else dt.date.fromisoformat(str(since))
    recent = F.col("invoice_date") >= F.lit(since)
    if stored_totals is None:
        invoices = t.invoices.where(recent).select("invoice_id", "invoice_date", "customer_id")
        totals = invoices.join(invoice_line_rollup(t, invoices).select("invoice_id", "invoice_total"),
                               "invoice_id", "inner")
    else:
        totals = stored_totals.where(recent).select("invoice_id", "invoice_date", "customer_id", "invoice_total")
    customers = t.customers.select("customer_id", "customer_name")
    named = totals.join(customers, "customer_id", "inner")
    counted = named if customers_first else totals
    month = F.last_day("invoice_date")
    months = counted.groupBy(month.alias("month")).agg(F.sum("invoice_total").alias("month_total"))
    cumulative = cumulative_by_period(months, "month", "month_total").select("month", "cumulative_total")
    # One row per calendar month: the size is bounded by the date range, so it is broadcast.
    return (named.withColumn("month", month)
                 .join(F.broadcast(cumulative), "month", "inner")
                 .select("invoice_id", "customer_name", "invoice_date", "invoice_total", "cumulative_total"))


def running_revenue_join(t: Tables, since="2015-01-01", totals: DataFrame | None = None) -> DataFrame:
    """Invoices since ``since`` with their total and the revenue accumulated through their month.

    Month totals count every invoice with lines, whether or not its customer
    is known; rows are shown for known customers.  All invoices of a month
    share the cumulative value.  ``totals`` is a stored table of invoice totals;
    without it they are worked out.
    """
    return _running_revenue(t, since, customers_first=False, stored_totals=totals)


def running_revenue_window(t: Tables, since="2015-01-01", totals: DataFrame | None = None) -> DataFrame:
    """Like :func:`running_revenue_join`, but accumulating over invoices of known customers only."""
    return _running_revenue(t, since, customers_first=True, stored_totals=totals)


def last_sale_per_salesperson(t: Tables, totals: DataFrame | None = None) -> DataFrame:
    """Each person's latest invoice with lines (ties: larger id), with customer and total.

    ``totals`` is a stored table of invoice totals; without it they are worked out.
    Candidates need a salesperson in people and a customer in customers.
    The latest invoice is a max over (date, id) per person, combined before
    the shuffle, so a person with a large share of invoices is no hot spot.
    """
    candidates = (invoices_with_totals(t) if totals is None else totals).join(
        t.people.select(F.col("person_id").alias("salesperson_person_id")), "salesperson_person_id", "left_semi") \
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
    latest = latest_per_group(candidates, ["salesperson_person_id"], ["invoice_date", "invoice_id"],
                              ["customer_id", "invoice_total"])
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    customers = t.customers.select("customer_id", "customer_name")
    return (latest.join(people, "salesperson_person_id", "inner")
                  .join(customers, "customer_id", "inner")
                  .select(F.col("salesperson_person_id").alias("person_id"), "full_name", "customer_id",
                          "customer_name", "invoice_date", "invoice_total"))


def salesperson_monthly_ranking(t: Tables, totals: DataFrame | None = None) -> DataFrame:
    """Salespeople ranked by revenue within each month; equal revenue shares a rank.

    ``totals`` is a stored table of invoice totals; without it they are worked out.
    """
    per_invoice = invoices_with_totals(t) if totals is None else totals
    monthly = per_invoice.groupBy(month_start(F.col("invoice_date")).alias("month_start"),
                                  "salesperson_person_id") \
        .agg(sum_or_zero(F.col("invoice_total")).cast("decimal(38,2)").alias("revenue"))
    spec = Window.partitionBy("month_start").orderBy(F.col("revenue").desc())
    ranked = monthly.withColumn("sales_rank", F.rank().over(spec).cast("int"))
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    return ranked.join(people, "salesperson_person_id", "left") \
        .select("month_start", "salesperson_person_id", "full_name", "revenue", "sales_rank")


# --- transactions ----------------------------------------------------------

def top_transaction_customers(t: Tables, n: int = 5) -> DataFrame:
    """Known customers owning one of the ``n`` largest transactions (ties: smaller id)."""
    largest = top_n(distinct_transactions(t, "customer_id", "transaction_amount"),
                    [F.col("transaction_amount").desc_nulls_last(), F.col("customer_transaction_id")], n) \
        .select("customer_id")
    return t.customers.select("customer_id", "customer_name", "customer_category", "phone_number",
                              "delivery_city_id").join(largest, "customer_id", "left_semi")


def customer_running_balance(t: Tables) -> DataFrame:
    """Each transaction with its customer's running total (order: date, then id).

    Accumulated per (customer, day) and then inside each day, so one
    customer with a large share of transactions is spread over its days.
    """
    rows = distinct_transactions(t, "customer_id", "transaction_date", "transaction_amount")
    out = running_sum_within(rows, ["customer_id"], "transaction_date", ["customer_transaction_id"],
                             "transaction_amount", "running_balance")
    return out.select("customer_transaction_id", "customer_id", "transaction_date", "transaction_amount",
                      F.col("running_balance").cast("decimal(28,2)").alias("running_balance"))
