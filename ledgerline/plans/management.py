"""Management reports across orders, invoices, payments and purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import line_amount, month_start, sum_or_zero
from ledgerline.operators.dedup import unique_by_id
from ledgerline.plans.common import distinct_transactions, order_line_rollup, sales_lines
from ledgerline.plans.facts import invoice_totals
from ledgerline.sources import Tables


def monthly_business_report(t: Tables, totals: DataFrame | None = None) -> DataFrame:
    """Per month: sales orders, invoices, payments and purchase orders with their values.

    ``totals`` is a stored table of :func:`~ledgerline.plans.facts.invoice_totals`;
    without it the totals are worked out.  Months in which nothing is dated have no row.
    """
    totals = invoice_totals(t) if totals is None else totals
    month = lambda date: month_start(F.col(date)).alias("month_start")
    count = F.count("*")
    orders = t.sales_orders.select("order_id", "order_date").join(order_line_rollup(t), "order_id", "left").groupBy(month("order_date")).agg(
        count.alias("orders"), F.sum("order_value").alias("order_value"))
    invoices = totals.groupBy(month("invoice_date")).agg(count.alias("invoices"), F.sum("invoice_total").alias("revenue"))
    payments = distinct_transactions(t, "transaction_type_id", "transaction_date", "transaction_amount").where("transaction_type_id = 3").groupBy(
        month("transaction_date")).agg(F.sum(-F.col("transaction_amount")).alias("payments"))
    lines = unique_by_id(t.purchase_order_lines.select("purchase_order_line_id", "purchase_order_id", "ordered_quantity", "unit_price"), "purchase_order_line_id")
    values = lines.groupBy("purchase_order_id").agg(F.sum(line_amount(F.col("ordered_quantity"), F.col("unit_price"))).alias("value"))
    purchases = t.purchase_orders.select("purchase_order_id", "order_date").join(values, "purchase_order_id", "left").groupBy(month("order_date")).agg(
        count.alias("purchase_orders"), F.sum("value").alias("purchase_value"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (orders, invoices, payments, purchases))
    kinds = {"orders": "bigint", "order_value": "decimal(38,2)", "invoices": "bigint", "revenue": "decimal(38,2)",
             "payments": "decimal(38,2)", "purchase_orders": "bigint", "purchase_value": "decimal(38,2)"}
    return every.groupBy("month_start").agg(*[sum_or_zero(F.col(c)).cast(kind).alias(c) for c, kind in kinds.items()])


def sales_cube(t: Tables) -> DataFrame:
    """Units, revenue and customers by month, customer category and brand, with all subtotals and the grand total.

    In a subtotal the columns left out are null and flagged by ``all_...``; a
    null without its flag is a customer or item that is unknown or has no value.
    Lines are totalled per customer and combination first.
    """
    brands = t.stock_items.select("stock_item_id", "brand")
    lines = sales_lines(t, "stock_item_id", "quantity", "unit_price").join(brands, "stock_item_id", "left")
    each = lines.groupBy(month_start(F.col("invoice_date")).alias("month_start"), "customer_id", "brand").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue"))
    each = each.join(t.customers.select("customer_id", "customer_category"), "customer_id", "left")
    left_out = lambda c, name: (F.grouping(c) == 1).alias(name)
    cube = each.cube("month_start", "customer_category", "brand").agg(
        left_out("month_start", "all_months"), left_out("customer_category", "all_categories"), left_out("brand", "all_brands"),
        F.sum("units").alias("units"), sum_or_zero(F.col("revenue")).cast("decimal(38,2)").alias("revenue"), F.count_distinct("customer_id").alias("customers"))
    return cube.where("units is not null")
