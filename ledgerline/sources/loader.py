"""Load job: raw exports to checked, de-duplicated, typed tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import TABLE_NAMES, read_table, table_path


def load_wholesale_tables(spark: SparkSession, source_dir: str, target_dir: str,
                          tables=TABLE_NAMES, max_parallel: int = 12) -> DataFrame:
    """Read each export with its declared schema, drop exact repeats and write a typed table.

    A missing column or a column of another type fails the job before
    anything is written.  Each table is replaced as a whole, so running the
    job again after a stop gives the same tables.  Returns one row per table:
    table_name, rows_read (repeats included) and rows_kept (distinct rows,
    nulls comparing equal), both counted from the files.
    """
    frames = {name: read_table(spark, source_dir, name) for name in tables}

    def write(name: str) -> None:
        frames[name].distinct().write.mode("overwrite").parquet(table_path(target_dir, name))

    # The tables are independent, so their jobs are submitted together and
    # share the cluster instead of running one after another.
    with ThreadPoolExecutor(max_workers=min(len(frames), max_parallel)) as pool:
        list(pool.map(write, frames))

    def counted(path: str, name: str, column: str) -> DataFrame:
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n"))
        return rows.select(F.lit(name).alias("table_name"),
                           *[(F.col("n") if c == column else F.lit(0)).cast("long").alias(c) for c in ("rows_read", "rows_kept")])

    counts = [counted(table_path(folder, name), name, column) for name in frames
              for folder, column in ((source_dir, "rows_read"), (target_dir, "rows_kept"))]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("rows_read").alias("rows_read"), F.sum("rows_kept").alias("rows_kept"))
