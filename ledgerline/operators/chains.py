"""Following links from row to row to their end, by doubling the steps in each round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def _doubled(paths: DataFrame, *also) -> DataFrame:
    """Paths twice as long: each goes on with the path that starts where it ends."""
    onward = paths.select(F.col("node").alias("last"), F.col("last").alias("_last"), F.col("steps").alias("_steps"),
                          *[F.col(c).alias(f"_{c}") for c in also])
    return paths.join(onward, "last", "left").select(
        "node", F.coalesce("_last", "last").alias("last"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
        *[F.least(c, f"_{c}").alias(c) for c in also])


def follow_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where the links of each ``node`` to its ``next`` lead: (ends, circles).

    ``links`` has one row for each node that has a successor.  ``ends`` has
    ``node``, ``last`` and ``steps`` for nodes whose links come to an end;
    ``circles`` has the same for nodes that run into a circle, where ``last`` is
    the first node of the circle that is met, and for the nodes in circles
    themselves, with 0 steps; ``size`` is the circle's number of nodes and
    ``before`` the node in the circle whose successor is ``last``.

    A chain of n nodes takes about log2(n) rounds, each written to the shared
    folder.  Nodes still going on after as many rounds as the longest possible
    chain takes are on a circle or lead to one.
    """
    links = stored(links.select("node", "next"), "links")
    paths, length, count = links.select("node", F.col("next").alias("last"), F.lit(1).cast("bigint").alias("steps")), 1, links.count()
    going = lambda p: p.join(links.select(F.col("node").alias("last")), "last", "left_semi")
    while length <= count and not going(paths).isEmpty():
        paths, length = stored(_doubled(paths), "paths"), 2 * length
    endless = going(paths).select("node", "last")
    ends = paths.join(endless.select("node"), "node", "left_anti")
    if endless.isEmpty():
        none = F.lit(None).cast("bigint")
        return ends, ends.limit(0).select("*", none.alias("size"), none.alias("before"))

    # After that many steps every path stands on a circle, and every node of a circle is stood on.
    inside = endless.select(F.col("last").alias("node")).distinct()
    ring = stored(links.join(inside, "node", "left_semi"), "rings")
    names, length, count = ring.select("node", F.col("next").alias("last"), F.lit(1).alias("steps"), F.least("node", "next").alias("name")), 1, ring.count()
    while length <= count:
        names, length = stored(_doubled(names, "name").withColumn("steps", F.lit(1)), "ring-names"), 2 * length
    sizes = names.groupBy("name").agg(F.count("*").alias("size"))
    ring_of = names.select("node", "name").join(sizes, "name").join(ring.select(F.col("next").alias("node"), F.col("node").alias("before")), "node").select(
        F.col("node").alias("last"), "size", "before")
    tails = links.join(endless.select("node"), "node", "left_semi").join(inside, "node", "left_anti")
    entering = inside.select("node", F.col("node").alias("last"), F.lit(0).cast("bigint").alias("steps"))
    if not tails.isEmpty():
        entering = entering.unionByName(follow_links(tails)[0])
    return ends, entering.join(ring_of, "last").select("node", "last", "steps", "size", "before")
