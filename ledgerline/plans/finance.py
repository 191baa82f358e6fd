"""Receivables, fulfilment and margin reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start, sum_or_zero
from ledgerline.plans.common import distinct_order_lines, distinct_transactions, sales_lines
from ledgerline.sources import Tables


def customer_credit_exposure(t: Tables) -> DataFrame:
    """Customers whose open balance exceeds their credit limit.

    The open balance is the sum of outstanding_balance over the customer's
    distinct transactions that are not finalized (invoices add, payments
    subtract).  Customers without a credit limit have no limit to exceed and
    are left out.  Columns: customer_id, customer_name, credit_limit,
    open_balance (decimal(28,2)), over_limit (open_balance - credit_limit),
    open_transactions.  Sorted by over_limit descending, then customer_id.
    """
    open_rows = distinct_transactions(t, "customer_id", "outstanding_balance", "is_finalized") \
        .where(~F.col("is_finalized"))
    balances = open_rows.groupBy("customer_id").agg(
        sum_or_zero(F.col("outstanding_balance")).cast("decimal(28,2)").alias("open_balance"),
        F.count(F.lit(1)).alias("open_transactions"))
    limited = t.customers.where(F.col("credit_limit").isNotNull()) \
        .select("customer_id", "customer_name", "credit_limit")
    exposed = limited.join(balances, "customer_id", "inner").where(F.col("open_balance") > F.col("credit_limit"))
    return (exposed.select("customer_id", "customer_name", "credit_limit", "open_balance",
                           (F.col("open_balance") - F.col("credit_limit")).cast("decimal(28,2)").alias("over_limit"),
                           "open_transactions")
                   .orderBy(F.col("over_limit").desc(), "customer_id"))


def monthly_pick_shortfall(t: Tables) -> DataFrame:
    """Per order month, how much of what was ordered on picked orders was picked.

    Distinct order lines of orders whose picking is complete, grouped by the
    month of the order date.  Columns: month_start, lines, ordered_units,
    picked_units, short_lines (lines picked below the ordered quantity),
    fill_rate (picked / ordered units, decimal(9,4), null when nothing was
    ordered).  Sorted by month_start.
    """
    picked_orders = t.sales_orders.where(F.col("picking_completed_when").isNotNull()) \
        .select("order_id", month_start(F.col("order_date")).alias("month_start"))
    lines = distinct_order_lines(t, "order_id", "quantity", "picked_quantity")
    monthly = lines.join(picked_orders, "order_id", "inner").groupBy("month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("ordered_units"),
        F.sum("picked_quantity").alias("picked_units"),
        F.count(F.when(F.col("picked_quantity") < F.col("quantity"), True)).alias("short_lines"))
    fill = F.when(F.col("ordered_units") > 0,
                  (F.col("picked_units").cast("decimal(20,0)") / F.col("ordered_units")).cast("decimal(9,4)"))
    return monthly.select("month_start", "lines", "ordered_units", "picked_units", "short_lines",
                          fill.alias("fill_rate")).orderBy("month_start")


def item_monthly_profit(t: Tables) -> DataFrame:
    """Per stock item and invoice month: invoiced units, sales value, profit and margin.

    Distinct invoice lines of known invoices; unknown stock items are kept
    (their name is null).  sales_value is the sum of extended_price
    without the tax in it, profit the sum of line_profit; margin is profit / sales_value as
    decimal(9,4), null when the sales value is 0.
    """
    rows = sales_lines(t, "stock_item_id", "quantity", "extended_price", "tax_amount", "line_profit")
    rows = rows.withColumn("net_price", (F.col("extended_price") - F.col("tax_amount")).cast("decimal(18,2)"))
    monthly = rows.groupBy("stock_item_id", month_start(F.col("invoice_date")).alias("month_start")).agg(
        F.sum("quantity").alias("units"),
        F.sum("net_price").alias("sales_value"),
        F.sum("line_profit").alias("profit"))
    names = t.stock_items.select("stock_item_id", "stock_item_name")
    margin = F.when(F.col("sales_value") != 0, (F.col("profit") / F.col("sales_value")).cast("decimal(9,4)"))
    return monthly.join(names, "stock_item_id", "left").select(
        "stock_item_id", "stock_item_name", "month_start", F.col("units").cast("bigint").alias("units"),
        "sales_value", "profit", margin.alias("margin"))


def salesperson_customer_retention(t: Tables) -> DataFrame:
    """Per salesperson and month, customers invoiced and how many were also invoiced the month before.

    Invoices are reduced to distinct (salesperson, customer, month) triples;
    a customer is retained when the same salesperson invoiced them in the
    immediately preceding calendar month (an equi-join on month - 1, no
    window).  Columns: month_start, salesperson_person_id, customers,
    retained_customers, retention_rate (retained / customers of the previous
    month, decimal(9,4), null in a salesperson's first month or after a gap).
    """
    active = t.invoices.select("salesperson_person_id", "customer_id",
                               month_start(F.col("invoice_date")).alias("month_start")).distinct()
    earlier = active.select("salesperson_person_id", "customer_id",
                            F.add_months("month_start", 1).alias("month_start"), F.lit(True).alias("_before"))
    flagged = active.join(earlier, ["salesperson_person_id", "customer_id", "month_start"], "left")
    monthly = flagged.groupBy("month_start", "salesperson_person_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_before").alias("retained_customers"))
    previous = monthly.select(F.add_months("month_start", 1).alias("month_start"), "salesperson_person_id",
                              F.col("customers").alias("_previous_customers"))
    rate = F.when(F.col("_previous_customers") > 0,
                  (F.col("retained_customers").cast("decimal(20,0)") / F.col("_previous_customers"))
                  .cast("decimal(9,4)"))
    return (monthly.join(previous, ["month_start", "salesperson_person_id"], "left")
                   .select("month_start", "salesperson_person_id", "customers", "retained_customers",
                           rate.alias("retention_rate")))
