"""Customer reports: addresses, price levels, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import bracket_label, date_text, month_start, starts_with_ci
from ledgerline.operators.components import components
from ledgerline.operators.ranking import top_n_per_group
from ledgerline.operators.reshape import pivot_agg, unpivot_non_null
from ledgerline.plans.common import in_year, invoices_with_totals, sales_lines
from ledgerline.session import stored
from ledgerline.sources import Tables

ADDRESS_COLUMNS = ("delivery_address_line1", "delivery_address_line2",
                   "postal_address_line1", "postal_address_line2")
#: Shortened names that one task compares; more names make more tasks, not larger ones.
TASK_NAMES = 200_000


def customer_addresses(t: Tables, prefix: str = "Quillfeather Toys") -> DataFrame:
    """Each non-null address line of customers whose name begins with ``prefix``, one per row.

    Sorted by customer_name, then the source column name.
    """
    customers = t.customers.where(starts_with_ci(F.col("customer_name"), prefix)) \
        .select("customer_id", "customer_name", *ADDRESS_COLUMNS)
    rows = unpivot_non_null(customers, ["customer_id", "customer_name"], list(ADDRESS_COLUMNS),
                            "address_column", "address_line")
    return rows.orderBy("customer_name", "address_column", "customer_id")


def _purchases(t: Tables) -> DataFrame:
    """Distinct invoice lines of known invoices and known customers."""
    rows = sales_lines(t, "stock_item_id", "unit_price")
    return rows.join(t.customers.select("customer_id", "customer_name"), "customer_id", "inner")


def _dearest(t: Tables, order_by: Sequence[Column], n: int) -> DataFrame:
    """Distinct purchases among each customer's ``n`` first distinct values of ``order_by``.

    The lines are read once.  Every task drops rows beyond its own ``n`` first
    values before the shuffle, so a customer with many purchases stays small.
    """
    purchases = _purchases(t).select("customer_id", "customer_name", "stock_item_id", "unit_price",
                                     "invoice_date").distinct()
    return top_n_per_group(purchases, ["customer_id"], order_by, n, mode="dense", rank_col="place").drop("place")


def customer_top_price_levels(t: Tables, n: int = 2) -> DataFrame:
    """Every purchase at one of the customer's ``n`` highest distinct prices (null is the lowest)."""
    return _dearest(t, [F.col("unit_price").desc_nulls_last()], n)


def customer_top_item_prices(t: Tables, n: int = 2) -> DataFrame:
    """Each customer's purchases of its ``n`` dearest distinct (item, price) pairs, ties cut.

    Pairs are ordered by price descending (nulls last), then item id.  One
    item may take several places at different prices; a pair without a price
    takes a place but has no purchases.  Sorted by customer, then price ascending.
    """
    kept = _dearest(t, [F.col("unit_price").desc_nulls_last(), F.col("stock_item_id")], n)
    return kept.where(F.col("unit_price").isNotNull() & F.col("stock_item_id").isNotNull()) \
        .orderBy("customer_id", "unit_price", "stock_item_id", "invoice_date")


def _labelled_invoices(t: Tables, lo: int | None = None, hi: int | None = None) -> DataFrame:
    customers = t.customers.select("customer_id", bracket_label(F.col("customer_name")).alias("label"))
    invoices = t.invoices.select("invoice_id", "customer_id", "invoice_date")
    if lo is not None:
        customers = customers.where(F.col("customer_id").between(lo, hi))
        invoices = invoices.where(F.col("customer_id").between(lo, hi))
    return invoices.join(customers, "customer_id", "inner") \
        .withColumn("month_start", month_start(F.col("invoice_date")))


def monthly_customer_pivot(t: Tables, lo: int = 2, hi: int = 6,
                           labels: Sequence[str] | None = None) -> DataFrame:
    """Invoice counts per month for five customer labels, one column per label.

    A label is the bracketed part of a customer name.  Invoices of customers
    with ids in [lo, hi] are counted under every listed label equal to their
    customer's label; empty cells are 0.  The default labels are those of
    customers lo .. lo + 4, looked up with a join rather than collected.
    Sorted by the month's real date.
    """
    invoices = _labelled_invoices(t, lo, hi)
    if labels is None:
        slots = t.customers.where(F.col("customer_id").between(lo, lo + 4)).select(
            (F.col("customer_id") - F.lit(lo) + F.lit(1)).cast("int").alias("slot"),
            bracket_label(F.col("customer_name")).alias("label"))
    else:
        if len(labels) != 5:
            raise ValueError("exactly five labels are needed")
        slots = t.spark.createDataFrame([(i + 1, str(v)) for i, v in enumerate(labels)], "slot int, label string")
    counted = invoices.join(F.broadcast(slots), "label", "left")
    wide = pivot_agg(counted, ["month_start"], "slot", [1, 2, 3, 4, 5], F.count("invoice_id"),
                     names=[f"label_{i}" for i in range(1, 6)], fill=0)
    return wide.orderBy("month_start").select(
        date_text(F.col("month_start")).alias("month_start_text"),
        *[F.col(f"label_{i}").cast("bigint").alias(f"label_{i}") for i in range(1, 6)])


def customer_label_pivot_all(t: Tables) -> DataFrame:
    """Invoice counts per month for every customer label, one row per month and label.

    The number of labels grows with the customers, so they are rows, not
    columns; :func:`monthly_customer_pivot` has columns for chosen labels.
    Columns: month_start, label, invoices; months without an invoice for a
    label have no row.
    """
    return _labelled_invoices(t).where(F.col("label").isNotNull()).groupBy("month_start", "label").agg(
        F.count(F.lit(1)).alias("invoices"))


def customer_revenue_month_pivot(t: Tables, year: int = 2015) -> DataFrame:
    """Per known customer with lines invoiced in ``year``: revenue of each month as m01..m12."""
    per_invoice = invoices_with_totals(t, "invoice_date", "customer_id", invoice_filter=in_year("invoice_date", year))
    per_invoice = per_invoice.withColumn("month", F.month("invoice_date"))
    names = [f"m{m:02d}" for m in range(1, 13)]
    wide = pivot_agg(per_invoice, ["customer_id"], "month", list(range(1, 13)),
                     F.sum("invoice_total"), names=names)
    customers = t.customers.select("customer_id", "customer_name")
    return wide.join(customers, "customer_id", "inner").select(
        "customer_id", "customer_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in names])


def near_names(names: DataFrame) -> DataFrame:
    """Links (``id``, ``near``) between the ``names`` of one ``city`` that are one edit apart, directly or through others.

    Names are not compared pair by pair: each is written down once without each
    of its letters.  Two names that agree without the letter at the same place
    differ by a replaced letter, and a name that equals another without one
    letter by an inserted one.
    """
    size = F.char_length("name")
    tasks = int((names.agg(F.sum(size)).first()[0] or 0) // TASK_NAMES + 1)
    cuts = names.where("name <> ''").select("city", "id", F.posexplode(F.transform(
        F.sequence(F.lit(1), size), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, size)))).alias("place", "cut"))
    whole = names.where("city is not null and name is not null").select("city", "id", F.lit(-1).alias("place"), F.col("name").alias("cut"))
    written = cuts.unionByName(whole).repartition(tasks, "city", "cut")
    replaced = F.min("id").over(Window.partitionBy("city", "cut", "place"))
    inserted = F.min(F.when(F.col("place") < 0, F.col("id"))).over(Window.partitionBy("city", "cut"))
    return written.select("id", "place", replaced.alias("replaced"), inserted.alias("inserted")).where("place >= 0").select(
        "id", F.explode(F.array("replaced", "inserted")).alias("near")).where("id <> near")


def customer_master(t: Tables) -> DataFrame:
    """Every customer with the smallest ``customer_id`` among its likely duplicates, and their number.

    Customers of one city match if their names are equal or one edit apart,
    ignoring case and surplus white space; matches of matches belong together.
    """
    name = F.lower(F.regexp_replace(F.regexp_replace("customer_name", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    named = t.customers.select("customer_id", F.col("delivery_city_id").alias("city"), name.alias("name"))
    names = named.groupBy("city", "name").agg(F.min("customer_id").alias("id"), F.count("*").alias("customers"))
    names = stored(names, "customer-names")
    groups = components(near_names(names)).select(F.col("node").alias("id"), F.col("component").alias("master"))
    masters = names.join(groups, "id", "left").withColumn("master_customer_id", F.coalesce("master", "id"))
    sizes = masters.groupBy("master_customer_id").agg(F.sum("customers").alias("group_size"))
    return named.join(masters.select("city", "name", "master_customer_id"), [named.city.eqNullSafe(masters.city), named.name.eqNullSafe(masters.name)]).select(
        "customer_id", "master_customer_id").join(sizes, "master_customer_id").select("customer_id", "master_customer_id", "group_size")
