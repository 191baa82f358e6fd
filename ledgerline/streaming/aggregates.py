"""The streaming aggregates: monthly revenue, customer balances, item units.

Each ``*_stream`` function builds the streaming DataFrame of changed result
rows; :func:`run_upsert` runs it into an upsert table and :func:`read_result`
reads the current table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import line_amount, month_start
from ledgerline.streaming.sinks import read_upserted, upsert_writer


@dataclass(frozen=True)
class StreamResult:
    """Where a streaming aggregate keeps its progress and its table."""
    checkpoint: str
    table: str
    keys: Sequence[str]


def invoice_revenue_updates(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Monthly lines and revenue from a stream of invoice lines.

    Each invoice_line_id counts once (streaming de-duplication state); lines
    whose invoice is unknown are left out by the join with the static
    invoices.  Late lines update their own month.
    """
    unique = lines.select("invoice_line_id", "invoice_id", "quantity", "unit_price") \
        .dropDuplicates(["invoice_line_id"])
    months = invoices.select("invoice_id", month_start(F.col("invoice_date")).alias("month_start"))
    return (unique.join(months, "invoice_id", "inner")
                  .groupBy("month_start")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("revenue")))


def customer_balance_updates(transactions: DataFrame) -> DataFrame:
    """Per-customer count, amounts and latest date from a stream of transactions."""
    unique = transactions.select("customer_transaction_id", "customer_id", "transaction_amount",
                                 "outstanding_balance", "transaction_date") \
        .dropDuplicates(["customer_transaction_id"])
    return unique.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("total_amount"),
        F.sum("outstanding_balance").alias("outstanding"),
        F.max("transaction_date").alias("last_transaction_date"))


def item_units_updates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and units per (order month, stock item) from a stream of order lines."""
    unique = lines.select("order_line_id", "order_id", "stock_item_id", "quantity") \
        .dropDuplicates(["order_line_id"])
    months = orders.select("order_id", month_start(F.col("order_date")).alias("month_start"))
    return (unique.join(months, "order_id", "inner")
                  .groupBy("month_start", "stock_item_id")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))


def run_upsert(updates: DataFrame, result: StreamResult, available_now: bool = True,
               name: str | None = None, snapshot_every: int = 50) -> StreamingQuery:
    """Start the stream into its upsert table; with ``available_now`` it stops when caught up."""
    writer = (updates.writeStream.outputMode("update")
                     .option("checkpointLocation", result.checkpoint)
                     .foreachBatch(upsert_writer(result.table, result.keys, snapshot_every)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_result(spark: SparkSession, result: StreamResult, updates: DataFrame) -> DataFrame:
    """The current result table (empty with the right columns before the first batch)."""
    empty = spark.createDataFrame([], updates.schema)
    return read_upserted(spark, result.table, result.keys, empty)


def invoice_revenue_table(df: DataFrame) -> DataFrame:
    """Final columns: month_start, lines, revenue (0 when no line has a price)."""
    return df.select("month_start", "lines",
                     F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def customer_balance_table(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "transactions",
                     F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
                     F.coalesce(F.col("outstanding"), F.lit(0)).cast("decimal(28,2)").alias("outstanding"),
                     "last_transaction_date")


def item_units_table(df: DataFrame) -> DataFrame:
    return df.select("month_start", "stock_item_id", "lines", F.col("units").cast("bigint").alias("units"))
