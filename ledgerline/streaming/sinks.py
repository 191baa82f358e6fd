"""Upsert sink for streaming aggregates: a changelog table resolved on read.

Each micro-batch writes the new full values of the result rows it changed
into its own partition ``batch_id=N`` of the table folder.  Rewriting a
batch (after a restart replays it) replaces exactly that partition, so the
sink is idempotent.  Every ``snapshot_every`` batches the sink also writes
the whole resolved table as of that batch into ``_snapshots/batch_id=N``
(a folder Spark's file listing skips), computed only from batches below N
and the batch itself, so a replay writes the same snapshot.  Reading takes
the newest snapshot and the changes after it and keeps the newest row per
key with one aggregation, so the cost of a read is bounded by the table
size plus the changes since the last snapshot, not by the stream's age.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.session import files

SNAPSHOTS = "_snapshots"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows as partition ``batch_id``; a marker file says that it is complete."""
    df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") \
        .parquet(_folder(path, batch_id))


def _folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def _complete(spark: SparkSession, path: str, batch_id: int) -> bool:
    system, marker = files(spark, f"{_folder(path, batch_id)}/_SUCCESS")
    return system.exists(marker)


def read_all_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Every row ever written to ``path``, or None if nothing is written there yet; other errors surface."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_snapshot(spark: SparkSession, path: str, before_batch: int | None = None) -> int | None:
    """Batch id of the newest complete snapshot (below ``before_batch`` if given), or None."""
    snapshots = f"{path.rstrip('/')}/{SNAPSHOTS}"
    system, folder = files(spark, snapshots)
    if not system.exists(folder):
        return None
    names = [status.getPath().getName() for status in system.listStatus(folder)]
    ids = sorted((int(name.partition("=")[2]) for name in names if name.startswith("batch_id=")), reverse=True)
    return next((i for i in ids if (before_batch is None or i < before_batch) and _complete(spark, snapshots, i)), None)


def read_changelog(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows needed to resolve the table: the newest snapshot and the changes after it.

    With ``before_batch``, only batches below it count (the table as it was
    before that batch).  Batches are numbered without gaps, so only the folders
    after the snapshot are looked up.  Returns None when nothing was written yet.
    """
    path = path.rstrip("/")
    snap_id = latest_snapshot(spark, path, before_batch)
    parts = []
    if snap_id is not None:
        parts.append(spark.read.option("basePath", f"{path}/{SNAPSHOTS}").parquet(_folder(f"{path}/{SNAPSHOTS}", snap_id)))
    later = takewhile(lambda i: (before_batch is None or i < before_batch) and _complete(spark, path, i),
                      count(0 if snap_id is None else snap_id + 1))
    folders = [_folder(path, i) for i in later]
    if folders:
        parts.append(spark.read.option("basePath", path).parquet(*folders))
    return reduce(DataFrame.unionByName, parts) if parts else None


def resolve_latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest logged row of every key (one aggregation, combined before the shuffle)."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def upsert_writer(path: str, keys: Sequence[str] = (), snapshot_every: int = 50):
    """A ``foreachBatch`` function writing each batch's changed rows to ``path``.

    With ``keys`` given, every ``snapshot_every``-th batch also writes a
    snapshot of the whole resolved table.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
        if keys:
            snapshot_if_due(df.sparkSession, path, keys, batch_id, snapshot_every)
    return write


def snapshot_if_due(spark: SparkSession, path: str, keys: Sequence[str], batch_id: int, every: int) -> None:
    """Write the resolved table as of ``batch_id`` when ``batch_id`` is a positive multiple of ``every``."""
    if batch_id > 0 and batch_id % every == 0:
        # Not from the snapshot of this batch that an interrupted run may have left.
        changes = read_changelog(spark, path, before_batch=batch_id).unionByName(
            spark.read.option("basePath", path.rstrip("/")).parquet(_folder(path, batch_id)))
        write_batch(resolve_latest(changes, keys), f"{path.rstrip('/')}/{SNAPSHOTS}", batch_id)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], empty: DataFrame) -> DataFrame:
    """The current result table: newest row per key (``empty`` gives the schema when no batch ran)."""
    log = read_changelog(spark, path)
    if log is None:
        return empty
    return resolve_latest(log, keys)
