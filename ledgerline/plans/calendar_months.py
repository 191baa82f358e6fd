"""Month ranges given as 'YYYY-MM' parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_month(value) -> dt.date:
    """'2013-01' (or a date) to the first day of that month."""
    if isinstance(value, dt.date):
        return value.replace(day=1)
    year, month = str(value).split("-")[:2]
    return dt.date(int(year), int(month), 1)


def month_range(spark: SparkSession, start_month, end_month) -> DataFrame:
    """One row per month from ``start_month`` to ``end_month`` inclusive: year, month, month_start.

    Generated by Spark from the two bounds, so its size is the length of the
    range, not of any table.
    """
    start, end = parse_month(start_month), parse_month(end_month)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.select(F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                         "month_start")
