"""Wide fact tables and the reusable invoice totals table.

Builders return lazy DataFrames; the ``write_*`` functions store them.  The
fact tables are partitioned by month and written with dynamic partition
overwrite, so rebuilding some months replaces exactly those months; months
that have no rows any more are emptied.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import line_amount, month_start
from ledgerline.plans.calendar_months import parse_month
from ledgerline.plans.common import invoices_with_totals
from ledgerline.sources import Tables


def _month_filter(date_col: str, months: Sequence | None):
    if not months:
        return None
    starts = sorted({parse_month(m) for m in months})
    return reduce(or_, [(F.col(date_col) >= F.lit(s)) & (F.col(date_col) < F.add_months(F.lit(s), 1)) for s in starts])


def _with_item_names(t: Tables, rows: DataFrame) -> DataFrame:
    """``rows`` with stock_item_name; the catalogue does not grow with sales, so it is sent to the rows, which stay where they are."""
    return rows.join(F.broadcast(t.stock_items.select("stock_item_id", "stock_item_name")), "stock_item_id", "left")


def invoice_sales_fact(t: Tables, months: Sequence | None = None, dealt: bool = False) -> DataFrame:
    """One row per distinct invoice line of a known invoice, with customer, salesperson and item.

    ``months`` (first days or 'YYYY-MM') limits the build to those invoice
    months.  customer_name and stock_item_name are null when unknown;
    line_amount is quantity x unit_price.

    With ``dealt`` the rows come as ``deal_by_month`` deals them out, for
    ``write_by_month``; this is done before item names and amounts widen them.
    """
    invoices = t.invoices.select("invoice_id", "invoice_date", "customer_id", "salesperson_person_id")
    wanted = _month_filter("invoice_date", months)
    if wanted is not None:
        invoices = invoices.where(wanted)
    lines = t.invoice_lines.select("invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price")
    if wanted is not None:
        lines = lines.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    # Customers meet the invoices, not the many more lines.
    invoices = invoices.join(t.customers.select("customer_id", "customer_name"), "customer_id", "left")
    rows = lines.dropDuplicates(["invoice_line_id"]).join(invoices, "invoice_id", "inner")
    month = month_start(F.col("invoice_date"))
    if dealt:
        rows = deal_by_month(rows, month, "invoice_line_id")
    return _with_item_names(t, rows).select(
        "invoice_line_id", "invoice_id", "invoice_date", month.alias("invoice_month"),
        "customer_id", "customer_name", "salesperson_person_id", "stock_item_id", "stock_item_name",
        "quantity", "unit_price", line_amount(F.col("quantity"), F.col("unit_price")).alias("line_amount"))


def order_sales_fact(t: Tables, months: Sequence | None = None, dealt: bool = False) -> DataFrame:
    """One row per distinct order line of a known order, with customer, city, item and amounts.

    With ``dealt`` the rows come as ``deal_by_month`` deals them out, for
    ``write_by_month``; this is done before item names and amounts widen them.
    """
    orders = t.sales_orders.select("order_id", "order_date", "customer_id",
                                   F.col("picking_completed_when").isNotNull().alias("order_is_picked"))
    wanted = _month_filter("order_date", months)
    if wanted is not None:
        orders = orders.where(wanted)
    lines = t.order_lines.select("order_line_id", "order_id", "stock_item_id", "quantity", "picked_quantity",
                                 "unit_price")
    if wanted is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    # Customers meet the orders, not the many more lines.
    orders = orders.join(t.customers.select("customer_id", "customer_name", "delivery_city_id"), "customer_id", "left")
    rows = lines.dropDuplicates(["order_line_id"]).join(orders, "order_id", "inner")
    month = month_start(F.col("order_date"))
    if dealt:
        rows = deal_by_month(rows, month, "order_line_id")
    return _with_item_names(t, rows).select(
        "order_line_id", "order_id", "order_date", month.alias("order_month"),
        "order_is_picked", "customer_id", "customer_name", "delivery_city_id", "stock_item_id",
        "stock_item_name", "quantity", "picked_quantity", "unit_price",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("line_amount"),
        line_amount(F.col("picked_quantity"), F.col("unit_price")).alias("picked_amount"))


def invoice_totals(t: Tables) -> DataFrame:
    """One row per invoice with lines: date, customer, salesperson, lines, units, total."""
    return invoices_with_totals(t).select(
        "invoice_id", "invoice_date", "customer_id", "salesperson_person_id", "lines",
        F.col("units").cast("bigint").alias("units"), "invoice_total")


def deal_by_month(df: DataFrame, month: str | Column, order_col: str | None = None) -> DataFrame:
    """``df`` range partitioned on (``month``, ``order_col``).

    A month larger than one task can handle is split across several tasks,
    and each task has rows of only a few months.
    """
    return df.repartitionByRange(month, *([order_col] if order_col else []))


def write_by_month(df: DataFrame, path: str, month_col: str, order_col: str | None = None,
                   months: Sequence | None = None, dealt: bool = False) -> None:
    """Write ``df`` partitioned by ``month_col``, replacing only the months present in ``df``.

    ``months``, those that ``df`` was built for, are replaced even where ``df``
    has no rows for them: such a month is then empty.

    Rows pass through ``deal_by_month`` before the write, unless ``dealt`` says
    that they have: each task then writes files for only a few months, and rows
    are clustered by ``order_col`` inside each month.
    """
    keys = [month_col] + ([order_col] if order_col else [])
    wanted = sorted({parse_month(m) for m in months or ()})
    written = Observation()
    ((df if dealt else deal_by_month(df, *keys))
       .sortWithinPartitions(*keys)
       .observe(written, *[F.max(F.col(month_col) == F.lit(m)).alias(str(m)) for m in wanted] or [F.count(F.lit(1)).alias("rows")])
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(month_col)
       .parquet(path))
    for month in wanted:
        if not written.get.get(str(month)):
            df.drop(month_col).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{month_col}={month}")


def write_table(df: DataFrame, path: str) -> None:
    """Write (or replace) an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def replace_by_month(df: DataFrame, path: str, month_col: str, order_col: str) -> None:
    """Write ``df`` partitioned by ``month_col`` in place of everything that was there before."""
    (df.repartitionByRange(month_col, order_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(month_col).parquet(path))
