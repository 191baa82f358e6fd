"""Ranking, top-n, paging and latest-per-group.

Three tie rules are used by the reports:

* ``exact`` - exactly n rows; the ordering must be made unique by the caller
  with a tie-break column (``row_number``).
* ``ties``  - rows whose rank is at most n, so ties with the n-th row stay
  (``rank``).
* ``dense`` - rows among the n best distinct values (``dense_rank``).

Per-group filters compare the rank with a literal, which Spark turns into a
group limit before the window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"exact": F.row_number, "ties": F.rank, "dense": F.dense_rank}


def rank_column(mode: str, partition_by: Sequence[str | Column], order_by: Sequence[Column]) -> Column:
    """The rank of each row under one of the tie rules."""
    if mode not in _RANKERS:
        raise ValueError(f"unknown tie rule {mode!r}; use one of {sorted(_RANKERS)}")
    spec = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by \
        else Window.orderBy(*order_by)
    return _RANKERS[mode]().over(spec)


def top_n_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                    n: int, mode: str = "exact", rank_col: str = "rank") -> DataFrame:
    """The best ``n`` rows (or values) of each group, with their rank.

    Callers pre-aggregate so that a group holds one row per candidate, which
    keeps a hot group small before the per-group sort.
    """
    ranked = df.withColumn(rank_col, rank_column(mode, partition_by, order_by))
    return ranked.where(F.col(rank_col) <= F.lit(n))


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """At most ``n`` rows in the given order (each task keeps n, then one merge)."""
    return df.orderBy(*order_by).limit(n)


def at_least_nth_value(df: DataFrame, value_col: str, n: int) -> DataFrame:
    """Rows whose value is among the ``n`` largest, ties included (rank <= n).

    The n-th largest value is the smallest of the top n values, found with a
    top-n (no full sort) and applied as a scalar subquery, so no window runs
    over the whole input.  Null values never qualify.
    """
    nth = (df.where(F.col(value_col).isNotNull())
             .select(value_col)
             .orderBy(F.col(value_col).desc())
             .limit(n)
             .agg(F.min(value_col)))
    return df.where(F.col(value_col) >= nth.scalar())


def page(df: DataFrame, order_by: Sequence[Column], offset: int, limit: int | None) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of the ordered result."""
    ordered = df.orderBy(*order_by)
    if offset:
        ordered = ordered.offset(offset)
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered


def latest_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                     payload_cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``order_cols`` in each group, as one aggregation.

    ``max`` over a struct compares field by field, so the order columns act
    as the sort key and tie-break.  Unlike a window, the aggregation combines
    partial results before the shuffle, so a group holding a large share of
    all rows costs one row per task.
    """
    picked = F.max(F.struct(*[F.col(c) for c in [*order_cols, *payload_cols]])).alias("_latest")
    return (df.groupBy(*group_cols).agg(picked)
              .select(*group_cols, *[F.col(f"_latest.{c}").alias(c) for c in [*order_cols, *payload_cols]]))
