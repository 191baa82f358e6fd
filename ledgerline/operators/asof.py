"""Nearest-match (as-of) joins that split hot keys.

The usual plan, a window per key over both tables, sends all rows of a key to
one task.  Here both tables are sorted together by key and position into ranges
of about equal size, so that a hot key spans several ranges; the last match of
each range is handed on to the key's next ranges, which are at most as many as
there are ranges at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored


def match_nearest(left: DataFrame, right: DataFrame, key: str, at: str, later: bool = False,
                  or_equal: bool = True, both: bool = False) -> DataFrame:
    """Every row of ``left`` with ``match``, the row of ``right`` (a struct) nearest to it.

    Candidates have the same ``key`` and an ``at`` before the left row's, or
    after it with ``later``; ``or_equal`` also takes an equal one.  ``right``
    has one row for each ``key`` and ``at``.  ``match`` is null if there is no
    candidate; null keys match nothing.

    With ``both``, the rows of ``right`` are matched in the same pass too: every
    row of either table gives a row with the structs ``left`` and ``match``, one
    of them its own, the other the nearest.  Two rows with an equal ``at`` are
    matched from one side only: from the left with ``or_equal``, else from the
    right.  ``left`` then also has one row for each ``key`` and ``at``.
    """
    right = right.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    own, other = F.struct(*[F.col(c) for c in left.columns]), F.struct(*[F.col(c) for c in right.columns])
    side = lambda is_left: F.lit(int(is_left == or_equal))  # what comes first on a tie can be matched by the other
    rows = left.select(F.col(key).alias("_key"), F.col(at).alias("_at"), side(True).alias("_side"), own.alias("_left")).unionByName(
        right.select(F.col(key).alias("_key"), F.col(at).alias("_at"), side(False).alias("_side"), other.alias("match")), allowMissingColumns=True)
    order = [F.col("_at").desc() if later else F.col("_at").asc(), F.col("_side")]
    ranges = stored(rows.repartitionByRange("_key", *order).withColumn("_range", F.spark_partition_id()), "ordered-rows")

    inside = Window.partitionBy("_range", "_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = F.min_by if later else F.max_by
    looked_up = ["_left", "match"] if both else ["match"]
    ends = ranges.groupBy("_key", "_range").agg(*[nearest(c, F.when(F.col(c).isNotNull(), F.col("_at"))).alias(c) for c in looked_up])
    before = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only keys that span several ranges have such rows: fewer rows than there are ranges.
    handed_on = ends.select("_key", "_range", *[F.last(c, ignorenulls=True).over(before).alias(f"{c}_before") for c in looked_up]).where(
        " or ".join(f"{c}_before is not null" for c in looked_up))
    found = ranges.withColumns({c: F.last(c, ignorenulls=True).over(inside) for c in looked_up})
    if not both:
        found = found.where("_left is not null")
    found = found.join(F.broadcast(handed_on), ["_key", "_range"], "left").withColumns({c: F.coalesce(c, f"{c}_before") for c in looked_up})
    return found.select(F.col("_left").alias("left"), "match") if both else found.select("_left.*", "match")
