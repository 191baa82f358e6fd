"""Monthly revenue with a lateness limit: closed months are not reopened.

A month closes ``lateness_days`` after its last day, measured on the line's
own arrival time (``last_edited_when``, as ``arrived_at``).  Lines arriving after their month
closed are set aside in a late-lines table instead of changing the month.
Because the decision uses each row's own timestamps, a replayed batch makes
the same decision.  Each line id counts once, however far apart or out of order
its copies arrive: no line is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import line_amount, month_start
from ledgerline.session import files, new_run_dir
from ledgerline.streaming.sinks import read_all_batches, read_changelog, resolve_latest, snapshot_if_due, write_batch


def classify_lines(lines: DataFrame, invoices: DataFrame, lateness_days: int) -> DataFrame:
    """Stream of distinct lines of known invoices with their month and an ``is_late`` flag."""
    arrived = (lines.select("invoice_line_id", "invoice_id", "quantity", "unit_price",
                            F.col("last_edited_when").cast("timestamp").alias("arrived_at"))
                    .dropDuplicates(["invoice_line_id"]))
    months = invoices.select("invoice_id", month_start(F.col("invoice_date")).alias("month_start"))
    closes_at = F.to_timestamp(F.date_add(F.add_months(F.col("month_start"), 1), lateness_days))
    return (arrived.join(months, "invoice_id", "inner")
                   .withColumn("is_late", F.col("arrived_at") >= closes_at))


def month_merger(months_path: str, late_path: str, snapshot_every: int = 50):
    """``foreachBatch`` function: set late lines aside, add on-time lines to their months.

    Month rows are merged with their values as of the previous batch (read
    from the changelog below this batch id), so replaying a batch rewrites
    the same partition with the same values.  Every ``snapshot_every``
    batches the whole month table is snapshotted so reads stay bounded.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Both outputs come from one written copy, so the stream's state is used once; the copy goes afterwards.
        copy = new_run_dir(spark, "classified-lines")
        batch.write.parquet(copy)
        batch = spark.read.schema(batch.schema).parquet(copy)
        write_batch(batch.where(F.col("is_late")).drop("is_late"), late_path, batch_id)
        delta = (batch.where(~F.col("is_late"))
                      .groupBy("month_start")
                      .agg(F.count(F.lit(1)).alias("d_lines"),
                           F.coalesce(F.sum(line_amount(F.col("quantity"), F.col("unit_price"))),
                                      F.lit(0)).alias("d_revenue")))
        previous = read_changelog(spark, months_path, before_batch=batch_id)
        if previous is None:
            merged = delta.select("month_start", F.col("d_lines").alias("lines"),
                                  F.col("d_revenue").cast("decimal(38,2)").alias("revenue"))
        else:
            prior = resolve_latest(previous, ["month_start"])
            merged = delta.join(prior, "month_start", "left").select(
                "month_start",
                (F.col("d_lines") + F.coalesce(F.col("lines"), F.lit(0))).alias("lines"),
                (F.col("d_revenue") + F.coalesce(F.col("revenue"), F.lit(0))).cast("decimal(38,2)")
                .alias("revenue"))
        write_batch(merged, months_path, batch_id)
        snapshot_if_due(spark, months_path, ["month_start"], batch_id, snapshot_every)
        system, folder = files(spark, copy)
        system.delete(folder, True)
    return merge


def run_revenue_with_lateness(classified: DataFrame, months_path: str, late_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = (classified.writeStream.outputMode("append")
                        .option("checkpointLocation", checkpoint)
                        .foreachBatch(month_merger(months_path, late_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_months(spark: SparkSession, months_path: str, late_path: str) -> DataFrame:
    """Month rows (month_start, lines, revenue) with late_lines, the distinct lines set aside for the month."""
    log = read_changelog(spark, months_path)
    late = read_all_batches(spark, late_path)
    months = resolve_latest(log, ["month_start"]) if log is not None else spark.createDataFrame(
        [], "month_start date, lines bigint, revenue decimal(38,2)")
    late_counts = (late.groupBy("month_start").agg(F.count_distinct("invoice_line_id").alias("late_lines"))
                   if late is not None else spark.createDataFrame([], "month_start date, late_lines bigint"))
    return (months.join(late_counts, "month_start", "full")
                  .select("month_start", F.coalesce("lines", F.lit(0)).alias("lines"),
                          F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                          F.coalesce("late_lines", F.lit(0)).alias("late_lines")))
