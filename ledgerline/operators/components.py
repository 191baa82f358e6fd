"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node next to it."""
    if larger:
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return near.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return moved.unionAll(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node that links lead to, ``component``.

    ``edges`` has two integer columns; loops, repeats and either direction are
    fine, and nodes without links do not appear.  Large-star and small-star
    steps alternate until nothing changes; each result is written to the shared
    folder, so the number of rounds doesn't lengthen the lineage.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        links = stored(_stars(_stars(links, True).distinct(), False).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    ends = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return ends.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
