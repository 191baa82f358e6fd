"""Goods and money followed across tables: stock movements, orders to cash, ledger gaps, backorders, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators.running import running_sum_within
from ledgerline.plans.common import distinct_invoice_lines, distinct_transactions, sales_lines
from ledgerline.sources import Tables


def invoice_ledger_reconciliation(t: Tables) -> DataFrame:
    """What each invoice's lines add up to beside what the customer ledger has booked for it.

    One row per invoice id found in invoices, lines or transactions.  Both
    amounts include tax; an amount is null where a side has nothing, and so is
    the difference (ledger less lines).
    """
    money = "decimal(38,2)"
    known = t.invoices.select("invoice_id", F.lit(True).alias("_known"))
    lines = distinct_invoice_lines(t, "invoice_id", "extended_price").groupBy("invoice_id").agg(
        F.sum("extended_price").cast(money).alias("lines_amount"))
    ledger = distinct_transactions(t, "invoice_id", "transaction_amount").where(F.col("invoice_id").isNotNull()) \
        .groupBy("invoice_id").agg(F.sum("transaction_amount").cast(money).alias("ledger_amount"))
    return known.join(lines, "invoice_id", "full").join(ledger, "invoice_id", "full").select(
        "invoice_id", F.col("_known").isNotNull().alias("is_known"), "lines_amount", "ledger_amount",
        (F.col("ledger_amount") - F.col("lines_amount")).cast(money).alias("difference"))


def order_to_cash(t: Tables) -> DataFrame:
    """Every sales order with the dates it was picked, first invoiced, fully delivered and fully settled.

    An order counts as delivered (settled) once all its invoices (all
    transactions naming them) have a date.  Stages are independent, so a later
    one may have a date while an earlier one has none.
    """
    def last_if_all(value):
        return F.when(F.count(value) == F.count(F.lit(1)), F.max(value))

    invoices = t.invoices.where(F.col("order_id").isNotNull()) \
        .select("invoice_id", "order_id", "invoice_date", F.to_date("confirmed_delivery_time").alias("delivered"))
    delivered = invoices.groupBy("order_id").agg(F.min("invoice_date").alias("invoiced_date"),
                                                 last_if_all(F.col("delivered")).alias("delivered_date"))
    # Copies of a transaction change neither the latest date nor whether all have one.
    settled = t.customer_transactions.select("invoice_id", "finalization_date") \
        .join(invoices.select("invoice_id", "order_id"), "invoice_id").groupBy("order_id") \
        .agg(last_if_all(F.col("finalization_date")).alias("settled_date"))
    orders = t.sales_orders.select("order_id", "customer_id", "order_date", F.to_date("picking_completed_when").alias("picked_date"))
    return orders.join(delivered, "order_id", "left").join(settled, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "picked_date", "invoiced_date", "delivered_date", "settled_date",
        F.datediff("settled_date", "order_date").alias("days_to_settle"))


def item_stock_movements(t: Tables) -> DataFrame:
    """Per stock item and month: units received, units sold, and received less sold since the first movement.

    A receipt counts on its receipt date, or on the day of its last edit where
    that is missing.  Opening stock is unknown, so the change may be negative.
    """
    receipts = t.purchase_order_lines.where(F.col("received_quantity") != 0).distinct().select(
        "stock_item_id", month_start(F.coalesce("last_receipt_date", F.to_date("last_edited_when"))).alias("month_start"),
        F.col("received_quantity").alias("received"), F.lit(0).alias("sold"))
    sales = sales_lines(t, "stock_item_id", "quantity").select(
        "stock_item_id", month_start(F.col("invoice_date")).alias("month_start"), F.lit(0).alias("received"), F.col("quantity").alias("sold"))
    months = receipts.unionByName(sales).groupBy("stock_item_id", "month_start").agg(
        F.sum("received").alias("received_units"), F.sum("sold").alias("sold_units"))
    moved = months.withColumn("_change", F.col("received_units") - F.col("sold_units"))
    return running_sum_within(moved, ["stock_item_id"], "month_start", ["month_start"], "_change", "change_to_date") \
        .select("stock_item_id", "month_start", "received_units", "sold_units", "change_to_date")


def items_bought_together(t: Tables) -> DataFrame:
    """Pairs of stock items found in the same orders, and how much more often than by chance (lift).

    Orders with the same set of items are counted first, so a basket that is
    ordered again and again is paired once.  A basket has each item once; the
    number of different items on one order bounds its pairs.
    """
    orders = t.order_lines.groupBy("order_id").agg(F.array_sort(F.collect_set("stock_item_id")).alias("items"))
    baskets = orders.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    item_orders = baskets.select(F.explode("items").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("orders"))
    first = baskets.select("items", "orders", F.posexplode("items").alias("place", "item_a"))
    pairs = first.select("item_a", F.explode(F.expr("slice(items, place + 2, size(items))")).alias("item_b"), "orders") \
        .groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders_together"))
    total = t.order_lines.agg(F.count_distinct("order_id")).scalar()
    return pairs.join(item_orders.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a") \
        .join(item_orders.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b") \
        .select("item_a", "item_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
