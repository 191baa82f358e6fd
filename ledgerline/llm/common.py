"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

__all__ = ["BATCH_BYTES", "slices", "stored", "texts"]

#: Bytes of text that an operator works on at a time; bounds the memory of a Python worker.
BATCH_BYTES = 1 << 20


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the identifier and the text as UTF-8 bytes (null: empty), named ``doc_id`` and ``text``."""
    return df.select(F.col(id_col).cast("long").alias("doc_id"),
                     F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b"")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        share = (np.cumsum(sizes) - sizes) // size
        cuts = np.flatnonzero(np.diff(share, prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], len(sizes)]):
            yield batch.slice(start, stop - start)
