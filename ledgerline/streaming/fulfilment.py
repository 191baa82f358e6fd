"""Orders and invoices as streams: which orders were not invoiced in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_invoice_updates(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per order, what has arrived of it so far: the order itself and its first and last invoice.

    Both streams run into one aggregation of minima and maxima, so it doesn't
    matter in which batches rows arrive, which stream is ahead or whether a row
    comes twice.  Invoices without an order are kept together under a null
    order, since they still tell how far the invoices have arrived.
    """
    none = lambda kind: F.lit(None).cast(kind)
    rows = orders.select("order_id", "customer_id", "order_date", F.col("last_edited_when").alias("arrived"), none("timestamp_ntz").alias("invoiced")).unionByName(
        invoices.select("order_id", none("bigint").alias("customer_id"), none("date").alias("order_date"),
                        none("timestamp_ntz").alias("arrived"), F.col("last_edited_when").alias("invoiced")))
    return rows.groupBy("order_id").agg(F.max("customer_id").alias("customer_id"), F.max("order_date").alias("order_date"), F.max("arrived").alias("arrived"),
                                        F.min("invoiced").alias("first_invoiced"), F.max("invoiced").alias("last_invoiced"))


def uninvoiced_orders(state: DataFrame, days: int = 14) -> DataFrame:
    """The orders without an invoice ``days`` days after their arrival, once both streams have passed that time."""
    orders, invoices = F.max("arrived"), F.max("last_invoiced")
    passed = state.agg(F.when(orders.isNotNull() & invoices.isNotNull(), F.least(orders, invoices))).scalar()
    deadline = F.col("arrived") + F.make_dt_interval(F.lit(days))
    return state.where("order_id is not null and arrived is not null").withColumn("deadline", deadline).where(
        (F.col("deadline") < passed) & (F.col("first_invoiced").isNull() | (F.col("first_invoiced") > F.col("deadline")))).select(
        "order_id", "customer_id", "order_date", "deadline")
