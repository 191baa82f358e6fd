"""Purchasing reports: suppliers, purchase orders and their contacts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.asof import match_nearest
from ledgerline.operators.dedup import unique_by_id
from ledgerline.operators.running import running_sum_within
from ledgerline.plans.common import distinct_invoice_lines
from ledgerline.sources import Tables

# Delivery methods that count as air freight in the finalized-deliveries report.
AIR_METHODS = ("Air Freight", "Refrigerated Air Freight")


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def suppliers_without_orders(t: Tables) -> DataFrame:
    """Suppliers that appear on no purchase order.  Columns: supplier_id, supplier_name."""
    ordered = t.purchase_orders.select("supplier_id")
    return t.suppliers.select("supplier_id", "supplier_name").join(ordered, "supplier_id", "left_anti")


def _finalized_in_range(t: Tables, start, end, methods: Sequence[str]) -> DataFrame:
    """Finalized purchase orders expected in [start, end] by a listed method, with the method name."""
    orders = t.purchase_orders.where(
        F.col("is_order_finalized")
        & F.col("expected_delivery_date").between(F.lit(_date(start)), F.lit(_date(end))))
    methods_df = t.delivery_methods.where(F.col("delivery_method_name").isin(list(methods)))
    return orders.join(methods_df, "delivery_method_id", "inner")


def finalized_deliveries(t: Tables, start="2013-01-01", end="2013-01-31",
                         methods: Sequence[str] = AIR_METHODS) -> DataFrame:
    """Finalized purchase orders expected in a date range by chosen delivery methods.

    Both dates are inclusive; method names match exactly.  supplier_name is
    null for an unknown supplier.  Sorted by expected_delivery_date, then
    purchase_order_id.
    """
    orders = _finalized_in_range(t, start, end, methods)
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    return (orders.join(suppliers, "supplier_id", "left")
                  .orderBy("expected_delivery_date", "purchase_order_id")
                  .select("purchase_order_id", "supplier_id", "order_date", "delivery_method_id",
                          "delivery_method_name", "contact_person_id", "expected_delivery_date",
                          "supplier_reference", "is_order_finalized", "supplier_name"))


def _with_names(orders: DataFrame, t: Tables) -> DataFrame:
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    people = t.people.select(F.col("person_id").alias("contact_person_id"),
                             F.col("full_name").alias("contact_full_name"))
    return (orders.join(suppliers, "supplier_id", "left")
                  .join(people, "contact_person_id", "left"))


def purchase_order_contacts(t: Tables) -> DataFrame:
    """Every purchase order with a known delivery method, with supplier and contact names.

    Columns: purchase_order_id, delivery_method_name, order_date,
    expected_delivery_date, supplier_name, contact_person_id,
    contact_full_name (null when the contact is missing or unknown).
    """
    orders = t.purchase_orders.join(t.delivery_methods, "delivery_method_id", "inner")
    return _with_names(orders, t).select(
        "purchase_order_id", "delivery_method_name", "order_date", "expected_delivery_date",
        "supplier_name", "contact_person_id", "contact_full_name")


def finalized_delivery_contacts(t: Tables, start="2013-01-01", end="2013-01-31",
                                methods: Sequence[str] = AIR_METHODS) -> DataFrame:
    """The finalized-deliveries selection shown with method, supplier and contact names."""
    orders = _finalized_in_range(t, start, end, methods)
    return _with_names(orders, t).select(
        "purchase_order_id", "delivery_method_name", "expected_delivery_date", "supplier_name",
        "contact_person_id", "contact_full_name")


def supplier_delivery_delays(t: Tables, as_of=None) -> DataFrame:
    """Per supplier, purchase orders still not finalized after their expected delivery date.

    ``as_of`` is the day the backlog is measured on; by default the newest
    purchase order date in the table (a scalar subquery, so the report
    needs no clock).  Orders count when not finalized and expected before
    ``as_of``.  Columns: supplier_id, supplier_name (null if unknown),
    overdue_orders, oldest_expected_date, max_days_overdue (int).  Sorted by
    overdue_orders descending, then supplier_id.
    """
    orders = t.purchase_orders
    day = F.lit(_date(as_of)) if as_of is not None else orders.agg(F.max("order_date")).scalar()
    overdue = orders.where(~F.col("is_order_finalized") & (F.col("expected_delivery_date") < day))
    per_supplier = overdue.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("overdue_orders"),
        F.min("expected_delivery_date").alias("oldest_expected_date"))
    suppliers = t.suppliers.select("supplier_id", "supplier_name")
    return (per_supplier.join(suppliers, "supplier_id", "left")
                        .select("supplier_id", "supplier_name", "overdue_orders", "oldest_expected_date",
                                F.datediff(day, F.col("oldest_expected_date")).cast("int").alias("max_days_overdue"))
                        .orderBy(F.col("overdue_orders").desc(), "supplier_id"))


def supplier_scorecard(t: Tables) -> DataFrame:
    """Every supplier with how completely and how quickly it delivers.

    fill_rate covers finalized lines and never counts more than was ordered on
    a line, so surplus on one doesn't make up for a shortage on another.
    mean_lead_days runs from order to last receipt; a line is late when that
    receipt came after the expected delivery date.
    """
    orders = t.purchase_orders.select("purchase_order_id", "supplier_id", "order_date", "expected_delivery_date")
    per_supplier = orders.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("purchase_orders"))
    final = F.col("is_line_finalized")
    ordered = F.sum(F.when(final, F.col("ordered_quantity")))
    lines = t.purchase_order_lines.distinct().join(orders, "purchase_order_id").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.when(ordered != 0, F.sum(F.when(final, F.least("received_quantity", "ordered_quantity"))) / ordered).alias("fill_rate"),
        F.avg(F.datediff("last_receipt_date", "order_date")).alias("mean_lead_days"),
        F.count_if(F.col("last_receipt_date") > F.col("expected_delivery_date")).alias("late_lines"))
    return t.suppliers.select("supplier_id", "supplier_name").join(per_supplier, "supplier_id", "left") \
        .join(lines, "supplier_id", "left").select(
            "supplier_id", "supplier_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("purchase_orders", "lines")],
            "fill_rate", "mean_lead_days", F.coalesce("late_lines", F.lit(0)).alias("late_lines"))


def delivery_promises(t: Tables) -> DataFrame:
    """Every waiting order line with the date by which incoming purchases cover it and all lines served before it.

    Lines of an item are served by order date, then line number.  Incoming are
    the open units of purchase orders expected on the newest order date or
    later.  The date is null if what is on order doesn't reach that far.
    """
    orders = t.sales_orders.where("picking_completed_when is null").select("order_id", "order_date")
    waiting = unique_by_id(t.order_lines.where("quantity > picked_quantity").select(
        "order_line_id", "order_id", "stock_item_id", (F.col("quantity") - F.col("picked_quantity")).alias("waiting_units")), "order_line_id")
    waiting = running_sum_within(waiting.join(orders, "order_id"), ["stock_item_id"], "order_date", ["order_line_id"], "waiting_units", "upto")
    today = t.sales_orders.agg(F.max("order_date")).scalar()
    expected = t.purchase_orders.where(F.col("expected_delivery_date") >= today).select("purchase_order_id", "expected_delivery_date")
    open_lines = unique_by_id(t.purchase_order_lines.where("not is_line_finalized and ordered_quantity > received_quantity").select(
        "purchase_order_line_id", "purchase_order_id", "stock_item_id", (F.col("ordered_quantity") - F.col("received_quantity")).alias("units")), "purchase_order_line_id")
    daily = open_lines.join(expected, "purchase_order_id").groupBy("stock_item_id", "expected_delivery_date").agg(F.sum("units").alias("units"))
    by_date = Window.partitionBy("stock_item_id").orderBy("expected_delivery_date")
    incoming = daily.select("stock_item_id", "expected_delivery_date", F.sum("units").over(by_date).alias("upto"))
    return match_nearest(waiting, incoming, "stock_item_id", "upto", later=True).select(
        "order_line_id", "order_id", "stock_item_id", "waiting_units", F.col("match.expected_delivery_date").alias("promised_date"))


def purchase_margins(t: Tables) -> DataFrame:
    """Every purchase order line beside the price at which its item last sold before the order, and the margin expected.

    Sales are first reduced to the last price of each item and day.
    """
    invoices = t.invoices.select("invoice_id", F.col("invoice_date").alias("last_sale_date"))
    sold = distinct_invoice_lines(t, "invoice_id", "stock_item_id", "unit_price").where("unit_price is not null").join(invoices, "invoice_id")
    prices = sold.groupBy("stock_item_id", "last_sale_date").agg(F.max_by("unit_price", "invoice_line_id").alias("last_sale_price"))
    lines = unique_by_id(t.purchase_order_lines.select(
        "purchase_order_line_id", "purchase_order_id", "stock_item_id", "ordered_quantity", "unit_price"), "purchase_order_line_id")
    lines = lines.join(t.purchase_orders.select("purchase_order_id", "order_date"), "purchase_order_id")
    found = match_nearest(lines, prices.withColumn("order_date", F.col("last_sale_date")), "stock_item_id", "order_date", or_equal=False)
    margin = F.col("ordered_quantity") * (F.col("match.last_sale_price") - F.col("unit_price"))
    return found.select("purchase_order_line_id", "stock_item_id", "order_date", "unit_price", "match.last_sale_date",
                        "match.last_sale_price", margin.cast("decimal(38,2)").alias("expected_margin"))
