"""Streaming reads of table exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import SCHEMAS, table_path

#: Bytes of files that a stream reads in one batch.
BATCH_BYTES = 64 << 30


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    A folder is watched for new files.  A single local file is turned into
    a one-file glob, since the stream source lists folders.
    """
    local = path.replace("file:", "", 1) if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def read_table_stream(spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a table's Parquet files in arrival order with the table's declared schema.

    A batch takes files up to ``batch_bytes`` together, one at least, so that
    many small files make few batches.
    """
    return (spark.readStream.schema(SCHEMAS[table])
                 .option("maxBytesPerTrigger", batch_bytes)
                 .parquet(stream_path(path)))


def table_stream(spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the export of ``table`` inside ``folder``."""
    return read_table_stream(spark, table_path(folder, table), table, batch_bytes)
