"""Removing repeated rows.

In the line and transaction tables a repeated identifier always repeats the
whole row, so keeping one row per identifier is the same as removing exact
repeats, while only the identifier has to be compared.  The de-duplication
is an aggregation that combines copies inside each task before the shuffle,
so even a row copied many times moves across the network about once per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per ``id_col``."""
    return df.dropDuplicates([id_col])
