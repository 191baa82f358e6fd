"""Estimates: distinct buyers, invoice total quantiles and heavy items per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.plans.common import invoices_with_totals, sales_lines
from ledgerline.sources import Tables


def approx_distinct_buyers_per_item(t: Tables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct invoiced customers per stock item (HyperLogLog++).

    Sketches are merged across tasks, so an item on a large share of lines
    costs one sketch per task.  relative_sd 0.01 keeps nearly every item
    within a few percent.
    """
    rows = t.invoice_lines.select("invoice_id", "stock_item_id") \
        .join(t.invoices.select("invoice_id", "customer_id"), "invoice_id", "inner")
    return rows.groupBy("stock_item_id").agg(
        F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("estimated_buyers"))


def approx_invoice_total_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per month: the number of invoices with an amount and estimated median and 90th percentile totals.

    Each estimate is one of the month's invoice totals, with a rank error of
    at most 1/accuracy.
    """
    per_invoice = invoices_with_totals(t, "invoice_date").where(F.col("invoice_total").isNotNull())
    quantiles = F.percentile_approx("invoice_total", [0.5, 0.9], accuracy)
    monthly = per_invoice.groupBy(month_start(F.col("invoice_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("invoices"), quantiles.alias("_q"))
    return monthly.select("month_start", "invoices",
                          F.col("_q")[0].alias("median_total"), F.col("_q")[1].alias("p90_total"))


def approx_top_items_per_month(t: Tables, share: float = 0.05) -> DataFrame:
    """Per month, the stock items holding at least ``share`` of the units invoiced.

    Units per (month, item) are combined before the shuffle, so this is exact
    at the cost of one small aggregation; the estimate column carries the
    exact count.
    """
    rows = sales_lines(t, "stock_item_id", "quantity")
    units = rows.groupBy(month_start(F.col("invoice_date")).alias("month_start"), "stock_item_id") \
        .agg(F.sum("quantity").alias("units"))
    totals = units.groupBy("month_start").agg(F.sum("units").alias("_total"))
    # One row per month: bounded by the calendar, so it is broadcast.
    return (units.join(F.broadcast(totals), "month_start", "inner")
                 .where(F.col("units") >= F.col("_total") * F.lit(share))
                 .select("month_start", "stock_item_id", F.col("units").cast("double").alias("estimated_units")))
