"""Demand forecasts from past sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.plans.common import sales_lines
from ledgerline.sources import Tables

#: Numbers of months whose mean may serve as an item's forecast; the first is taken where nothing tells them apart.
SPANS = (6, 12, 3, 1)
#: Months ahead for which a forecast must hold.
AHEAD = 3


def item_demand_forecast(t: Tables) -> DataFrame:
    """Each item's forecast for the month after the last one with sales, and for the last three beside what was sold.

    The forecast is the item's mean over its last months.  How many months is
    fitted per item: the span whose means came closest to the following three
    months in the past.  The forecasts for the last three months know only the
    sales before them.  Items without sales are forecast at 0.
    """
    sold = sales_lines(t, "stock_item_id", "quantity").groupBy("stock_item_id", month_start(F.col("invoice_date")).alias("month_start")).agg(
        F.sum("quantity").alias("units"))
    span = sold.agg(F.struct(F.min("month_start").alias("first"), F.max("month_start").alias("last"))).scalar()
    items = t.stock_items.select("stock_item_id", span.alias("span")).select("stock_item_id", "span.first", "span.last")
    grid = items.select("stock_item_id", "last", F.explode(F.sequence(
        F.least("first", F.add_months("last", -AHEAD)), F.add_months("last", 1), F.expr("interval 1 month"))).alias("month_start"))
    rows = grid.join(sold, ["stock_item_id", "month_start"], "left").withColumn(
        "units", F.when(F.col("month_start") <= F.col("last"), F.coalesce("units", F.lit(0))))
    by_month = Window.partitionBy("stock_item_id").orderBy("month_start")
    means = {n: F.avg("units").over(by_month.rowsBetween(1 - n, Window.currentRow)) for n in SPANS}
    rows = rows.select("*", *[F.lead("units", i).over(by_month).alias(f"next_{i}") for i in range(1, AHEAD + 1)], *[m.alias(f"mean_{n}") for n, m in means.items()])

    def fitted(back: int) -> F.Column:
        """The forecast as of ``back`` months before the last, from nothing later."""
        now = F.add_months("last", -back)
        known = F.col("month_start") <= F.add_months("last", -back - AHEAD)
        choices = [F.struct(F.coalesce(F.sum(F.when(known, sum((F.col(f"next_{i}") - F.col(f"mean_{n}")) ** 2 for i in range(1, AHEAD + 1)))), F.lit(0.0)).alias("miss"),
                            F.lit(place).alias("place"), F.max(F.when(F.col("month_start") == now, F.col(f"mean_{n}"))).alias("mean"))
                   for place, n in enumerate(SPANS)]
        return F.greatest(F.coalesce(F.least(*choices)["mean"], F.lit(0.0)), F.lit(0.0))

    forecasts = rows.groupBy("stock_item_id").agg(fitted(AHEAD).alias("earlier"), fitted(0).alias("latest"))
    shown = rows.where(F.col("month_start") > F.add_months("last", -AHEAD)).select("stock_item_id", "month_start", "last", "units")
    return shown.join(forecasts, "stock_item_id").select(
        "stock_item_id", "month_start", F.col("units").cast("bigint").alias("units"),
        F.when(F.col("month_start") > F.col("last"), F.col("latest")).otherwise(F.col("earlier")).alias("forecast_units"))
