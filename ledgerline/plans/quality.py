"""Data quality checks: orphans, repeated keys, null profiles and arrival delays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources import Tables
from ledgerline.sources.tables import SCHEMAS, TABLE_NAMES, key_column


def _flag_orphans(lines: DataFrame, parent: DataFrame, parent_key: str, parent_reason: str,
                  items: DataFrame) -> DataFrame:
    """Distinct lines with a ``reason`` (null for lines whose parent and item both exist)."""
    parents = parent.select(F.col(parent_key).alias("_parent"), F.lit(True).alias("_has_parent"))
    known_items = items.select(F.col("stock_item_id").alias("_item"), F.lit(True).alias("_has_item"))
    flagged = (lines.join(parents, lines[parent_key] == parents["_parent"], "left")
                    .join(known_items, lines["stock_item_id"] == known_items["_item"], "left"))
    no_parent = F.col("_has_parent").isNull()
    no_item = F.col("_has_item").isNull()
    reason = (F.when(no_parent & no_item, F.lit(f"{parent_reason}_and_item"))
               .when(no_parent, F.lit(parent_reason))
               .when(no_item, F.lit("unknown_item")))
    return flagged.withColumn("reason", reason).drop("_parent", "_has_parent", "_item", "_has_item")


def flag_order_line_orphans(t: Tables) -> DataFrame:
    """All distinct order lines with reason 'unknown_order', 'unknown_item', both, or null."""
    lines = t.order_lines.distinct()
    return _flag_orphans(lines, t.sales_orders, "order_id", "unknown_order", t.stock_items)


def flag_invoice_line_orphans(t: Tables) -> DataFrame:
    """All distinct invoice lines with reason 'unknown_invoice', 'unknown_item', both, or null."""
    lines = t.invoice_lines.distinct()
    return _flag_orphans(lines, t.invoices, "invoice_id", "unknown_invoice", t.stock_items)


def orphan_order_lines(t: Tables) -> DataFrame:
    """Order lines naming an unknown order or stock item: order_line_id, order_id, stock_item_id, reason."""
    return flag_order_line_orphans(t).where(F.col("reason").isNotNull()) \
        .select("order_line_id", "order_id", "stock_item_id", "reason")


def orphan_invoice_lines(t: Tables) -> DataFrame:
    """Invoice lines naming an unknown invoice or stock item."""
    return flag_invoice_line_orphans(t).where(F.col("reason").isNotNull()) \
        .select("invoice_line_id", "invoice_id", "stock_item_id", "reason")


def key_conflicts(t: Tables) -> DataFrame:
    """Identifier values carried by two or more rows, per table.

    n_rows counts the rows, n_versions the distinct whole rows among them.
    Repeated keys are first found from the key column alone; only rows with
    such keys are then compared whole (a semi join that adaptive execution
    broadcasts when the repeated keys are few).
    """
    parts = []
    for table in TABLE_NAMES:
        df = t[table]
        key = key_column(table)
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
        rows = df.join(repeated, key, "left_semi")
        versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(versions.groupBy(key).agg(
            F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    F.col("n_rows").cast("bigint").alias("n_rows"), "n_versions"))
    return reduce(DataFrame.unionByName, parts)


def column_null_profile(t: Tables) -> DataFrame:
    """Rows, nulls and distinct non-null values of every declared column of the twelve tables.

    Rows and nulls are plain counts, one result row per table, so an empty
    table has a row for each column too.  Only non-null values, as text (one
    rendering for each value of a column's type), are shuffled to count the
    distinct ones.
    """
    counts, values = [], []
    for table in TABLE_NAMES:
        columns = [f.name for f in SCHEMAS[table].fields]
        totals = t[table].agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in columns])
        filled = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("filled"))
                                     for c in columns]))
        counts.append(totals.select(F.lit(table).alias("table_name"), "rows", filled.alias("_count"))
                      .select("table_name", "_count.column_name", "rows", "_count.filled"))
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in columns]))
        values.append(t[table].select(F.lit(table).alias("table_name"), cells.alias("_cell"))
                      .select("table_name", "_cell.column_name", "_cell.value").where(F.col("value").isNotNull()))
    distinct = reduce(DataFrame.unionByName, values).distinct().groupBy("table_name", "column_name") \
        .agg(F.count(F.lit(1)).alias("_distinct"))
    return reduce(DataFrame.unionByName, counts).join(distinct, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rows", (F.col("rows") - F.col("filled")).alias("nulls"),
        F.coalesce("_distinct", F.lit(0)).alias("distinct_values"))


def late_arrivals(t: Tables) -> DataFrame:
    """Rows per (fact table, whole days between business date and arrival).

    Arrival is the calendar date of last_edited_when.  Lines take their
    order's or invoice's date; lines of unknown parents are left out.
    Repeated rows count once.
    """
    def delays(name: str, df: DataFrame, business: str) -> DataFrame:
        delay = F.datediff(F.to_date("last_edited_when"), F.col(business)).cast("int")
        return df.groupBy(delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "delay_days", "rows")

    orders = t.sales_orders.select("order_id", "order_date", "last_edited_when")
    order_lines = t.order_lines.select("order_line_id", "order_id", "last_edited_when") \
        .dropDuplicates(["order_line_id"]) \
        .join(t.sales_orders.select("order_id", "order_date"), "order_id", "inner")
    invoices = t.invoices.select("invoice_id", "invoice_date", "last_edited_when")
    invoice_lines = t.invoice_lines.select("invoice_line_id", "invoice_id", "last_edited_when") \
        .dropDuplicates(["invoice_line_id"]) \
        .join(t.invoices.select("invoice_id", "invoice_date"), "invoice_id", "inner")
    transactions = t.customer_transactions.select("customer_transaction_id", "transaction_date",
                                                  "last_edited_when") \
        .dropDuplicates(["customer_transaction_id"])
    return reduce(DataFrame.unionByName, [
        delays("sales_orders", orders, "order_date"),
        delays("order_lines", order_lines, "order_date"),
        delays("invoices", invoices, "invoice_date"),
        delays("invoice_lines", invoice_lines, "invoice_date"),
        delays("customer_transactions", transactions, "transaction_date"),
    ])
