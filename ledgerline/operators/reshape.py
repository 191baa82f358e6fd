"""Pivot and unpivot with SQL's conventions.

* A pivot always takes its value list, so no extra job discovers it, and
  empty count cells are 0 rather than null.
* An unpivot drops null values, as SQL ``UNPIVOT`` does; columns of
  different types are cast to text first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_agg(df: DataFrame, group_cols: Sequence[str], pivot_col: str, values: Sequence,
              agg: Column, names: Sequence[str] | None = None, fill=None) -> DataFrame:
    """One column per listed pivot value; optional fill for empty cells."""
    out = df.groupBy(*group_cols).pivot(pivot_col, list(values)).agg(agg)
    pivoted = [str(v) for v in values]
    if fill is not None:
        out = out.fillna(fill, subset=pivoted) if not isinstance(fill, Column) else out.select(
            *group_cols, *[F.coalesce(F.col(f"`{c}`"), fill).alias(c) for c in pivoted])
    if names is not None:
        out = out.select(*group_cols, *[F.col(f"`{old}`").alias(new) for old, new in zip(pivoted, names)])
    return out


def unpivot_non_null(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                     name_col: str, value_col: str, as_text: bool = False) -> DataFrame:
    """Columns become (name, value) rows; null values give no row."""
    source = df
    if as_text:
        source = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns])
    long = source.unpivot(list(ids), list(columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())
