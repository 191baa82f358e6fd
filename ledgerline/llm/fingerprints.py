"""Document fingerprints from closed syncmers of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import words

#: Words in a k-mer and in the inner substrings whose smallest hash decides on it.
K, S = 5, 2


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: all its anchors in order, each with its ``hash`` and ``at``, its first word's place.

    A run of ``K`` words is an anchor if the smallest hash among its inner runs
    of ``S`` words is the first or the last one (a closed syncmer), so whether
    it is one depends on nothing around it, and a shared passage has the same
    anchors at the same distances in both texts.  Texts with fewer than ``K`` words
    have one anchor, their words; blank texts have one, the text itself; null
    and empty texts have an empty fingerprint.
    """
    inner = K - S
    hashes = lambda i: F.get("_inner", i)
    df = df.withColumn("_words", words(F.col(text)))
    df = df.withColumn("_inner", F.transform("_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + j) for j in range(1, S)))))
    anchor = lambda h, at: F.struct(h.alias("hash"), at.cast("int").alias("at"))
    kmers = F.transform(
        F.slice("_inner", F.lit(1), F.greatest(F.size("_inner") - (K - 1), F.lit(0))),
        lambda h, i: F.when(F.least(h, hashes(i + inner)) <= F.least(*(hashes(i + j) for j in range(1, inner))),
                            anchor(F.shiftrightunsigned(F.xxhash64(h, hashes(i + inner - 1), hashes(i + inner)), 1), i)))
    df = df.withColumn("_anchors", F.array_compact(kmers))
    whole = F.when(F.size("_words") > 0, F.xxhash64("_words")).otherwise(F.xxhash64(text))
    anchors = F.when(F.coalesce(F.col(text), F.lit("")) == "", F.array().cast("array<struct<hash:bigint,at:int>>")).when(
        F.size("_anchors") == 0, F.array(anchor(whole, F.lit(0)))).otherwise(F.col("_anchors"))
    return df.withColumn(name, anchors).drop("_words", "_inner", "_anchors")


def spelled(fingerprint: Column) -> Column:
    """The fingerprint as text: for each anchor 16 hexadecimal digits of its hash and 8 of its place."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.lpad(F.hex(x["hash"]), 16, "0"), F.lpad(F.hex(x["at"]), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Twice the different anchors that two fingerprints have in common over those of each, from 0 to 1; 1 for two empty ones."""
    a, b = a["hash"], b["hash"]
    both = 2.0 * F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(both, F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))), F.lit(1.0))


def with_next(df: DataFrame, key: str, columns: dict[str, str], parts: int | None = None) -> DataFrame:
    """Add columns of the next row in descending order of ``key``; the last row's next is the first.

    ``columns`` maps names in the next row to new names.  Rows are dealt into
    ranges of the key; each range also gets the first row of the range after
    it, so no task sees more than its range.  Rows with equal keys follow each
    other in any order.
    """
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = sorted(set(df.agg(F.percentile_approx(key, shares, 10 * parts)).first()[0] or []))
    cuts = F.array(*(F.lit(b) for b in bounds)).cast("array<bigint>")
    ranged = df.withColumn("_range", F.size(F.filter(cuts, lambda b: b < F.col(key))))
    heads = sorted(ranged.groupBy("_range").agg(F.max(key)).collect())  # a row for each range
    if not heads:
        return df.select("*", *(F.col(old).alias(new) for old, new in columns.items()))
    target = F.create_map(*(F.lit(x) for i, (_, key_value) in enumerate(heads)
                            for x in (key_value, heads[(i + 1) % len(heads)][0])))
    guests = ranged.where(F.col(key).isin([h[1] for h in heads])).dropDuplicates([key]).withColumn("_range", target[F.col(key)])
    both = ranged.withColumn("_guest", F.lit(0)).unionByName(guests.withColumn("_guest", F.lit(1)))
    order = Window.partitionBy("_range").orderBy("_guest", F.col(key).desc())
    return both.select("*", *(F.lead(old).over(order).alias(new) for old, new in columns.items())).where(
        F.col("_guest") == 0).drop("_range", "_guest")
