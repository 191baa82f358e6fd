"""Build small typed tables for hand-worked tests (all values are made up)."""

from __future__ import annotations

from ledgerline.sources import Tables
from ledgerline.sources.tables import SCHEMAS


def frame(spark, table, rows):
    """A DataFrame of ``table`` from dicts; columns not given are null."""
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def tables(spark, **rows_by_table):
    """Tables holding the given rows; every other table is empty."""
    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}
    return Tables.from_frames(spark, **frames)
