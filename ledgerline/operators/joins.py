"""Join forms whose null rules differ.

``NOT EXISTS`` is a plain anti join.  ``NOT IN`` over a set that may hold a
null needs the set's null and emptiness status; it is computed here from two
scalar counts, so the main input is joined with an ordinary, shuffle- or
broadcast-planned anti join instead of a nested-loop null-aware join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_exists(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` whose key equals theirs."""
    keys = other.where(F.col(right_key).isNotNull()).select(F.col(right_key).alias("_k"))
    return df.join(keys, df[left_key] == keys["_k"], "left_anti")


def not_in(df: DataFrame, key: str, values: DataFrame, value_col: str) -> DataFrame:
    """Rows where ``key NOT IN (values)`` is true under SQL's three-valued logic.

    True when the set is empty; otherwise only for a non-null key that
    matches no value while the set holds no null.
    """
    stats = values.agg(F.count(F.lit(1)).alias("n"),
                       F.count(F.col(value_col)).alias("n_values"))
    size = stats.select("n").scalar()
    non_null = stats.select("n_values").scalar()
    kept = not_exists(df, values, key, value_col)
    return kept.where((size == F.lit(0)) | (F.col(key).isNotNull() & (size == non_null)))
