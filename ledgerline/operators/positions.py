"""Global positions, neighbours and tiles without a single-partition window.

The sort order is split into buckets given by a leading part of the sort
key.  A row's 0-based position is the number of rows in earlier buckets
(one small row per bucket) plus its position inside its bucket (a window
partitioned by bucket).  Neighbours are then equi-joins on position +/- k,
and tiles follow from the position and the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, bucket_cols: Sequence[str], order_within: Sequence[Column],
                    out_col: str = "position", bucket_rank_col: str | None = None,
                    bucket_size_col: str | None = None, total_col: str | None = None) -> DataFrame:
    """Add the 0-based position of each row in the order (bucket_cols, order_within).

    ``bucket_cols`` must lead the sort order and sort ascending with nulls
    first (Spark's default).  Optional outputs: ``bucket_rank_col``, the
    1-based position inside the bucket; ``bucket_size_col``, the bucket's row
    count; ``total_col``, the row count of the whole input.  All come from
    the one-row-per-bucket table, whose size is the number of buckets.
    """
    counts = df.groupBy(*bucket_cols).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    earlier = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(*bucket_cols, "_bucket_rows",
                            F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_before"),
                            F.sum("_bucket_rows").over(everything).alias("_total"))
    inside = F.row_number().over(Window.partitionBy(*bucket_cols).orderBy(*order_within))
    numbered = df.withColumn("_inside", inside)
    joined = numbered.join(offsets, [numbered[c].eqNullSafe(offsets[c]) for c in bucket_cols], "inner")
    joined = joined.select(numbered["*"], offsets["_before"], offsets["_bucket_rows"], offsets["_total"])
    out = joined.withColumn(out_col, F.col("_before") + F.col("_inside") - F.lit(1))
    renames = {"_inside": bucket_rank_col, "_bucket_rows": bucket_size_col, "_total": total_col}
    for temp, name in renames.items():
        out = out.withColumnRenamed(temp, name) if name else out.drop(temp)
    return out.drop("_before")


def neighbours(df: DataFrame, position_col: str, wanted: dict[str, tuple[int, str]]) -> DataFrame:
    """Add values of rows a fixed number of places away in position order.

    ``wanted`` maps an output column to (offset, source column); offset 1 is
    the next row, -1 the previous one.  Every row sends its values to the
    positions that need them, one aggregation gathers them per position and
    one equi-join attaches them, whatever the number of offsets.  For each
    output column a boolean ``<out>_found`` tells a missing row from a null
    value.
    """
    sends = [F.struct((F.col(position_col) - F.lit(offset)).alias("_pos"), F.lit(i).alias("_slot"),
                      F.col(src).cast("string").alias("_value"))
             for i, (offset, src) in enumerate(wanted.values())]
    sent = df.select(F.explode(F.array(*sends)).alias("_s")).select("_s.*")
    types = {out: df.schema[src].dataType for out, (_, src) in wanted.items()}
    gathered = sent.groupBy("_pos").agg(*[
        agg
        for i, out in enumerate(wanted)
        for agg in (F.max(F.when(F.col("_slot") == i, F.col("_value"))).alias(out),
                    F.max(F.col("_slot") == i).alias(f"{out}_found"))])
    joined = df.join(gathered, df[position_col] == gathered["_pos"], "left").drop("_pos")
    return joined.select(
        *[c for c in df.columns],
        *[F.col(out).cast(types[out]).alias(out) for out in wanted],
        *[F.coalesce(F.col(f"{out}_found"), F.lit(False)).alias(f"{out}_found") for out in wanted])


def tile(position: Column, rows: Column, tiles: int) -> Column:
    """NTILE bucket (1-based) from a 0-based position and the row count.

    With q = rows div tiles and r = rows mod tiles, the first r buckets hold
    q + 1 rows and the rest q rows.
    """
    q = F.floor(rows / F.lit(tiles))
    r = rows - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    early = F.floor(position / (q + F.lit(1))) + F.lit(1)
    late = r + F.floor((position - big) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(position < big, early).otherwise(late).cast("int")
