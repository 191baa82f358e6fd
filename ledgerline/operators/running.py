"""Running totals that scale.

A window ordered over a whole table without a partition sends every row to
one task.  The helpers here accumulate over coarse buckets first (months,
days), where the number of rows is small, and add the remainder inside each
bucket, so the work stays spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_by_period(totals: DataFrame, period_col: str, value_col: str,
                         out_col: str = "cumulative_total") -> DataFrame:
    """Running sum of one row per period, up to and including each period.

    ``totals`` holds one row per period (for example per month); the window
    runs over those few rows only.
    """
    spec = Window.orderBy(period_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn(out_col, F.sum(value_col).over(spec))


def running_sum_within(df: DataFrame, partition_cols: Sequence[str], bucket_col: str,
                       order_cols: Sequence[str], value_col: str, out_col: str, null_keys: bool = True) -> DataFrame:
    """Running sum per partition in the order (bucket_col, *order_cols).

    The sum of earlier buckets comes from one row per (partition, bucket),
    and the running sum inside a bucket from a window partitioned by
    (partition, bucket).  A partition key that holds a large share of rows is
    thus split over its buckets.  Null values add nothing; the sum over no
    value is 0.

    Rows with a null partition value form a partition of their own.  Where
    there are none, ``null_keys=False`` spares a shuffle of all rows: they are
    then joined to the sums by the keys that they are already dealt by.
    """
    keys = [*partition_cols, bucket_col]
    bucket_totals = df.groupBy(*keys).agg(F.coalesce(F.sum(value_col), F.lit(0)).alias("_bucket_total"))
    earlier = Window.partitionBy(*partition_cols).orderBy(bucket_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *keys, F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn("_inside", F.coalesce(F.sum(value_col).over(inside), F.lit(0)))
    total_type = bucket_totals.schema["_bucket_total"].dataType
    if null_keys:
        # Null-safe keys: a row with a null partition or bucket value still finds its offset.
        joined = within.join(offsets, [within[k].eqNullSafe(offsets[k]) for k in keys], "inner") \
            .select(within["*"], offsets["_before"])
    else:
        # A null bucket comes first, so there is nothing before it.
        joined = within.join(offsets, keys, "left").fillna(0, ["_before"]).select(*within.columns, "_before")
    return (joined.withColumn(out_col, (F.col("_before") + F.col("_inside")).cast(total_type))
                  .drop("_before", "_inside"))
