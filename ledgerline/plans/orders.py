"""Sales order reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import date_text, equals_ci_trimmed, month_name_ru, quarter, year_third
from ledgerline.operators.chains import follow_links
from ledgerline.operators.ranking import at_least_nth_value, latest_per_group, page, top_n
from ledgerline.plans.common import order_line_rollup
from ledgerline.session import stored
from ledgerline.sources import Tables

ITEM_217_NAME = "Ceramic mug (Yellow) el-217"


def _qualifying_lines(t: Tables, price, quantity) -> DataFrame:
    """Picked order lines priced above ``price`` or ordered above ``quantity``, repeats included."""
    return t.order_lines.where(
        F.col("picking_completed_when").isNotNull()
        & ((F.col("unit_price") > F.lit(price)) | (F.col("quantity") > F.lit(quantity))))


def picked_order_lines(t: Tables, price=100, quantity=20) -> DataFrame:
    """Picked order lines that are dear or large, with every column of the line and its order.

    The line must be picked; a null price fails only the price test.  The
    two picking and two edit timestamps are prefixed order_ and line_.
    """
    lines = _qualifying_lines(t, price, quantity).distinct() \
        .withColumnRenamed("picking_completed_when", "line_picking_completed_when") \
        .withColumnRenamed("last_edited_when", "line_last_edited_when")
    orders = t.sales_orders \
        .withColumnRenamed("picking_completed_when", "order_picking_completed_when") \
        .withColumnRenamed("last_edited_when", "order_last_edited_when")
    return orders.join(lines, "order_id", "inner").select(
        "order_id", "customer_id", "salesperson_person_id", "picked_by_person_id", "contact_person_id",
        "backorder_order_id", "order_date", "expected_delivery_date", "customer_purchase_order_number",
        "is_undersupply_backordered", "comments", "order_picking_completed_when", "order_last_edited_when",
        "order_line_id", "stock_item_id", "description", "package_type_id", "quantity", "unit_price",
        "tax_rate", "picked_quantity", "line_picking_completed_when", "line_last_edited_when")


def _calendar_rows(t: Tables, price, quantity) -> DataFrame:
    lines = _qualifying_lines(t, price, quantity).select("order_id")
    orders = t.sales_orders.select("order_id", "customer_id", "order_date") \
        .join(lines, "order_id", "left_semi")
    customers = t.customers.select("customer_id", "customer_name")
    day = F.col("order_date")
    return orders.join(customers, "customer_id", "inner").select(
        "order_id",
        date_text(day).alias("order_date_text"),
        month_name_ru(day).alias("month_name"),
        quarter(day).alias("quarter"),
        year_third(day).alias("year_third"),
        "customer_name")


REPORT_ORDER = ("quarter", "year_third", "order_date_text", "order_id")


def order_calendar(t: Tables, price=100, quantity=20) -> DataFrame:
    """Orders with a picked dear or large line, with calendar attributes of the order date.

    A semi join keeps each order once however many lines qualify.  Sorted by
    quarter, third of year, the date text (so the day of month comes first)
    and order id.
    """
    return _calendar_rows(t, price, quantity).orderBy(*REPORT_ORDER)


def order_calendar_page(t: Tables, offset: int = 1000, limit: int | None = 100,
                        price=100, quantity=20) -> DataFrame:
    """One page of the order calendar in report order."""
    return page(_calendar_rows(t, price, quantity), [F.col(c) for c in REPORT_ORDER], offset, limit)


def _orders_of_known_customers(t: Tables) -> DataFrame:
    customers = t.customers.select("customer_id", "customer_name", "phone_number")
    return t.sales_orders.join(customers, "customer_id", "inner")


def latest_orders(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` newest orders of known customers (ties: larger order id first)."""
    newest = top_n(_orders_of_known_customers(t), [F.col("order_date").desc(), F.col("order_id").desc()], n)
    return newest.select("order_id", "order_date", "customer_id", "customer_name", "phone_number",
                         "salesperson_person_id", "picked_by_person_id", "expected_delivery_date",
                         "picking_completed_when")


def latest_orders_with_salesperson(t: Tables, n: int = 10) -> DataFrame:
    """The newest orders with the name of the salesperson who took them."""
    newest = top_n(_orders_of_known_customers(t), [F.col("order_date").desc(), F.col("order_id").desc()], n)
    people = t.people.select(F.col("person_id").alias("salesperson_person_id"),
                             F.col("full_name").alias("salesperson_full_name"))
    return (newest.join(people, "salesperson_person_id", "left")
                  .orderBy(F.col("order_date").desc(), F.col("order_id").desc())
                  .select("order_id", "order_date", "customer_id", "customer_name", "phone_number",
                          "salesperson_person_id", "salesperson_full_name"))


def item_buyers(t: Tables, name: str = ITEM_217_NAME) -> DataFrame:
    """Distinct known customers who ordered the item called ``name``.

    The name matches ignoring case and trailing spaces.  It is looked up as a
    scalar subquery: no match gives no rows, and more than one match makes
    the job fail rather than mix items.
    """
    item_id = t.stock_items.where(equals_ci_trimmed(F.col("stock_item_name"), name)) \
        .select("stock_item_id").scalar()
    lines = t.order_lines.where(F.col("stock_item_id") == item_id).select("order_id")
    buyers = t.sales_orders.select("order_id", "customer_id").join(lines, "order_id", "left_semi") \
        .select("customer_id")
    return t.customers.select("customer_id", "customer_name", "phone_number") \
        .join(buyers, "customer_id", "left_semi")


def premium_item_cities(t: Tables, n: int = 3) -> DataFrame:
    """Delivery cities and pickers of orders holding one of the ``n`` dearest items, ties included.

    An item is premium when fewer than ``n`` items are strictly dearer.  Pairs
    of (delivery city, picker id) are made distinct before names are added,
    so two pickers sharing a name stay two rows.  picker_name is 'Unknown'
    when the picker is missing or not in people.
    """
    premium = at_least_nth_value(t.stock_items.select("stock_item_id", "unit_price"), "unit_price", n) \
        .select("stock_item_id")
    lines = t.order_lines.select("order_id", "stock_item_id").join(premium, "stock_item_id", "left_semi") \
        .select("order_id")
    orders = t.sales_orders.select("order_id", "customer_id", "picked_by_person_id") \
        .join(lines, "order_id", "left_semi")
    customers = t.customers.select("customer_id", F.col("delivery_city_id").alias("city_id"))
    pairs = orders.join(customers, "customer_id", "inner").select("city_id", "picked_by_person_id").distinct()
    cities = t.cities.select("city_id", "city_name")
    people = t.people.select(F.col("person_id").alias("picked_by_person_id"), "full_name")
    return (pairs.join(cities, "city_id", "inner")
                 .join(people, "picked_by_person_id", "left")
                 .select("city_id", "city_name", "picked_by_person_id",
                         F.coalesce("full_name", F.lit("Unknown")).alias("picker_name")))


def last_order_per_customer(t: Tables) -> DataFrame:
    """Each known customer's latest order (ties: larger id) with its line count and value.

    The latest order is a max over (date, id) per customer, which combines
    partial results before the shuffle; a customer with a large share of
    orders therefore costs no more than any other.
    """
    orders = t.sales_orders.select("customer_id", "order_date", "order_id") \
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
    latest = latest_per_group(orders, ["customer_id"], ["order_date", "order_id"], [])
    lines = t.order_lines.join(latest.select("order_id"), "order_id", "left_semi")
    rollup = order_line_rollup(t, lines).select("order_id", "lines", "order_value")
    customers = t.customers.select("customer_id", "customer_name")
    return (latest.join(rollup, "order_id", "left")
                  .join(customers, "customer_id", "inner")
                  .select("customer_id", "customer_name", "order_id", "order_date",
                          F.coalesce("lines", F.lit(0)).alias("lines"), "order_value"))


def orders_without_lines(t: Tables) -> DataFrame:
    """Sales orders with no order line.  Columns: order_id, customer_id, order_date."""
    return t.sales_orders.select("order_id", "customer_id", "order_date") \
        .join(t.order_lines.select("order_id"), "order_id", "left_anti")


__all__ = [
    "picked_order_lines", "order_calendar", "order_calendar_page", "latest_orders",
    "latest_orders_with_salesperson", "item_buyers", "premium_item_cities", "last_order_per_customer",
    "orders_without_lines",
]


# --- over time -------------------------------------------------------------

def backorder_chains(t: Tables) -> DataFrame:
    """Each chain of backorders from its first order, which no other order names, to its last.

    A chain ends at an order without a known backorder, or where the next one
    is in the chain already.  Orders that only name each other in a circle
    start no chain.
    """
    named = t.sales_orders.where("backorder_order_id is not null and backorder_order_id <> order_id").select(
        F.col("order_id").alias("node"), F.col("backorder_order_id").alias("next"))
    links = stored(named.join(t.sales_orders.select(F.col("order_id").alias("next")), "next", "left_semi"), "backorders")
    ends, circles = follow_links(links)
    chains = ends.select("node", "last", (F.col("steps") + 1).alias("orders")).unionByName(
        circles.select("node", F.col("before").alias("last"), (F.col("steps") + F.col("size")).alias("orders")))
    chains = chains.join(links.select(F.col("next").alias("node")), "node", "left_anti")
    dates = t.sales_orders.select("order_id", "order_date", "picking_completed_when")
    first, last = (dates.select(*[F.col(c).alias(f"{end}_{c}") for c in dates.columns]) for end in ("first", "last"))
    return chains.select(F.col("node").alias("first_order_id"), F.col("last").alias("last_order_id"), "orders").join(
        first, "first_order_id").join(last, "last_order_id").select(
        "first_order_id", "last_order_id", "orders", "first_order_date", "last_order_date",
        F.col("last_picking_completed_when").alias("picked_when"))


def customer_buying_periods(t: Tables, days: int = 90) -> DataFrame:
    """Each customer's orders as periods parted by pauses of more than ``days`` days.

    Orders are counted per day first, so a customer has at most one row a day.
    A period is open if it ended at most ``days`` days before the newest order of all.
    """
    daily = t.sales_orders.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    pause = F.date_diff("order_date", F.lag("order_date").over(by_date))
    daily = daily.withColumn("pause_days", pause).withColumn("starts", F.coalesce(F.col("pause_days") > days, F.lit(True)))
    periods = daily.withColumn("period", F.sum(F.col("starts").cast("int")).over(by_date)).groupBy("customer_id", "period").agg(
        F.min("order_date").alias("period_start"), F.max("order_date").alias("period_end"), F.sum("orders").alias("orders"),
        F.max(F.when(F.col("starts"), F.col("pause_days"))).alias("pause_days"))
    newest = t.sales_orders.agg(F.max("order_date")).scalar()
    return periods.select("customer_id", "period_start", "period_end", "orders", "pause_days",
                          (F.date_diff(newest, F.col("period_end")) <= days).alias("is_open"))
