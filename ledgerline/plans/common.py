"""Shared building blocks of the sales reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import line_amount
from ledgerline.operators.dedup import unique_by_id
from ledgerline.sources import Tables


def distinct_invoice_lines(t: Tables, *columns: str) -> DataFrame:
    """Invoice lines with repeats removed (a repeated id repeats the whole row)."""
    lines = t.invoice_lines
    if columns:
        lines = lines.select("invoice_line_id", *[c for c in columns if c != "invoice_line_id"])
    return unique_by_id(lines, "invoice_line_id")


def distinct_order_lines(t: Tables, *columns: str) -> DataFrame:
    lines = t.order_lines
    if columns:
        lines = lines.select("order_line_id", *[c for c in columns if c != "order_line_id"])
    return unique_by_id(lines, "order_line_id")


def distinct_transactions(t: Tables, *columns: str) -> DataFrame:
    rows = t.customer_transactions
    if columns:
        rows = rows.select("customer_transaction_id",
                           *[c for c in columns if c != "customer_transaction_id"])
    return unique_by_id(rows, "customer_transaction_id")


def invoice_line_rollup(t: Tables, invoices: DataFrame | None = None) -> DataFrame:
    """Per invoice id found on lines: line count, units, total and price sums.

    ``invoices`` (a frame with invoice_id) restricts the lines to those
    invoices with a semi join before repeats are removed, so a selective
    invoice filter shrinks everything after the scan.

    Repeats are removed first and the totals are then combined per invoice
    inside each task before the shuffle, so neither a heavily copied line
    nor a very large invoice concentrates in one task.
    Columns: invoice_id, lines, units, invoice_total (null when no line has
    a price), price_sum and price_count (for exact mean prices later).
    """
    lines = t.invoice_lines.select("invoice_line_id", "invoice_id", "quantity", "unit_price")
    if invoices is not None:
        lines = lines.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    unique = unique_by_id(lines, "invoice_line_id")
    return unique.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("invoice_total"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    )


def order_line_rollup(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Per order id found on lines: line count, ordered value and picked value.

    ``lines`` restricts the rollup to some order lines (default: all).
    """
    lines = (t.order_lines if lines is None else lines).select("order_line_id", "order_id", "quantity", "picked_quantity", "unit_price")
    unique = unique_by_id(lines, "order_line_id")
    return unique.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("order_value"),
        F.sum(line_amount(F.col("picked_quantity"), F.col("unit_price"))).alias("picked_value"),
        F.sum("unit_price").alias("price_sum"),
        F.count("unit_price").alias("price_count"),
    )


def invoices_with_totals(t: Tables, *invoice_cols: str, invoice_filter=None) -> DataFrame:
    """Invoices that have lines, with their line rollup; ``invoice_filter`` limits both to some invoices."""
    cols = invoice_cols or ("invoice_id", "invoice_date", "customer_id", "salesperson_person_id")
    invoices = t.invoices.select(*dict.fromkeys(("invoice_id", *cols)))
    if invoice_filter is None:
        return invoices.join(invoice_line_rollup(t), "invoice_id", "inner")
    invoices = invoices.where(invoice_filter)
    return invoices.join(invoice_line_rollup(t, invoices), "invoice_id", "inner")


def sales_lines(t: Tables, *line_cols: str, invoice_filter=None) -> DataFrame:
    """Distinct invoice lines joined to their invoice (unknown invoices drop out).

    Adds invoice_date and customer_id; ``invoice_filter`` is applied to the
    invoices before the join so that it reaches the invoice scan, and only the
    lines of those invoices are then searched for repeats.
    """
    invoices = t.invoices.select("invoice_id", "invoice_date", "customer_id")
    if invoice_filter is not None:
        lines = t.invoice_lines.select("invoice_line_id", "invoice_id", *line_cols)
        return unique_by_id(lines.join(invoices.where(invoice_filter), "invoice_id", "inner"), "invoice_line_id")
    return distinct_invoice_lines(t, "invoice_id", *line_cols).join(invoices, "invoice_id", "inner")


def mean_price(price_sum: str, price_count: str):
    """Exact mean of decimal(18,2) prices, rounded half up to 6 places; null if no price.

    Computed in integers: with s the sum in cents and c the count, the mean
    in millionths is (2 * |s| * 10^4 + c) div (2 * c), which rounds half away
    from zero without any intermediate decimal rounding.
    """
    cents = f"CAST(({price_sum}) * 100 AS DECIMAL(38,0))"
    num = f"(2 * abs({cents}) * 10000 + ({price_count}))"
    micro = f"(({num}) div (2 * ({price_count})))"
    value = f"CAST(sign({cents}) * {micro} AS DECIMAL(38,0)) / 1000000"
    return F.expr(f"CASE WHEN ({price_count}) > 0 THEN CAST({value} AS DECIMAL(22,6)) END")


def in_year(date_col: str, year: int):
    """``date_col`` falls in ``year``, written as a range so it reaches the Parquet scan."""
    return F.col(date_col).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
