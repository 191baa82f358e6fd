"""Jobs that write tables: load checks, month rebuilds and the quarantine split."""

import datetime as dt
import re
import shutil
import tempfile
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import facts
from ledgerline.sources import Tables, load_tables
from ledgerline.sources.loader import load_wholesale_tables
from ledgerline.sources.tables import SCHEMAS, TABLE_NAMES, table_path
from tests.tables import tables


def test_load_writes_distinct_typed_tables_and_reruns(spark, root):
    source = f"{root}/odd"
    target = tempfile.mkdtemp(prefix="typed-")
    first = {r.table_name: (r.rows_read, r.rows_kept) for r in load_wholesale_tables(spark, source, target).collect()}
    second = {r.table_name: (r.rows_read, r.rows_kept) for r in load_wholesale_tables(spark, source, target).collect()}
    assert first == second and set(first) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        written = spark.read.parquet(table_path(target, name))
        assert written.schema == SCHEMAS[name]
        original = spark.read.parquet(table_path(source, name))
        assert written.count() == first[name][1] == original.distinct().count()
        assert written.exceptAll(original.distinct()).count() == 0


@pytest.mark.parametrize("change", ["drop", "retype"])
def test_load_fails_on_schema_drift(spark, root, change):
    source = tempfile.mkdtemp(prefix="drift-")
    for name in TABLE_NAMES:
        if name != "people":
            shutil.copyfile(table_path(f"{root}/sf0.001", name), table_path(source, name))
    people = pq.read_table(table_path(f"{root}/sf0.001", "people"))
    if change == "drop":
        people = people.drop(["full_name"])
    else:
        people = people.set_column(0, "person_id", people["person_id"].cast(pa.int32()))
    pq.write_table(people, table_path(source, "people"))
    with pytest.raises(ValueError, match="people"):
        load_wholesale_tables(spark, source, tempfile.mkdtemp(prefix="typed-"))


def test_month_rebuild_replaces_only_that_month(spark, root):
    folder = f"{root}/sf0.01"
    out = tempfile.mkdtemp(prefix="fact-")
    t = load_tables(spark, folder)
    facts.write_by_month(facts.invoice_sales_fact(t), out, "invoice_month", "invoice_line_id")
    before = {r.invoice_month: r.n for r in
              spark.read.parquet(out).groupBy("invoice_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Rebuild March 2015 from a copy of the tables where March lost its even invoices.
    trimmed = load_tables(spark, folder)
    trimmed._frames["invoices"] = t.invoices.where(
        ~((F.trunc("invoice_date", "month") == F.lit("2015-03-01").cast("date")) & (F.col("invoice_id") % 2 == 0)))
    rebuilt = facts.invoice_sales_fact(trimmed, months=["2015-03"])
    facts.write_by_month(rebuilt, out, "invoice_month", "invoice_line_id")
    after = {r.invoice_month: r.n for r in
             spark.read.parquet(out).groupBy("invoice_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    march = [m for m in before if m.year == 2015 and m.month == 3][0]
    assert after[march] == rebuilt.count() < before[march]
    assert {m: n for m, n in after.items() if m != march} == {m: n for m, n in before.items() if m != march}


def test_quarantine_and_clean_split_all_distinct_lines(spark, root):
    folder = f"{root}/odd"
    orphans = jobs.orphan_order_lines(spark, folder)
    quarantine_dir = orphans.inputFiles()[0].rsplit("/line_status=", 1)[0]
    table = spark.read.parquet(quarantine_dir)
    quarantine = table.where(F.col("line_status") == "quarantine")
    clean = table.where(F.col("line_status") == "clean")
    distinct_lines = load_tables(spark, folder).order_lines.distinct()
    assert quarantine.count() + clean.count() == distinct_lines.count()
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert quarantine.select("order_line_id").intersect(clean.select("order_line_id")).count() == 0
    assert set(quarantine.columns) >= set(SCHEMAS["order_lines"].fieldNames())


@pytest.mark.parametrize("months", [["2015-03"], ["2015-03", "2015-04"]])
def test_rebuilding_an_emptied_month_leaves_no_rows_in_it(spark, root, months):
    folder, out = f"{root}/sf0.001", tempfile.mkdtemp(prefix="fact-")
    before = jobs.invoice_sales_fact(spark, folder, out).collect()
    t = load_tables(spark, folder)
    march = F.trunc("invoice_date", "month") == F.lit("2015-03-01").cast("date")
    rest = Tables(spark, folder, {"invoices": t.invoices.where(~march)})
    facts.write_by_month(facts.invoice_sales_fact(rest, months), out, "invoice_month", "invoice_line_id", months)
    left = [r for r in before if (r.invoice_date.year, r.invoice_date.month) != (2015, 3)]
    assert len(left) < len(before)
    assert sorted(spark.read.parquet(out).select(*before[0].__fields__).collect()) == sorted(left)


def test_a_job_goes_on_in_the_folder_it_is_given(spark, root):
    folder, out = f"{root}/sf0.001", tempfile.mkdtemp(prefix="stream-")
    first = sorted(jobs.customer_balance_stream(spark, folder, out).collect())
    assert sorted(jobs.customer_balance_stream(spark, folder, out).collect()) == first and first
    assert {r.batch_id for r in spark.read.parquet(f"{out}/table").select("batch_id").distinct().collect()} == {0}


def _shuffled(spark, df):
    """What each shuffle of ``df`` is dealt by and the columns that it moves, with only hinted broadcasts."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan)
    return [(by, set(re.findall(r"(\w+)#", columns))) for columns, by in found]


@pytest.mark.parametrize("name, line, added", [
    ("order_sales_fact", "order_line_id", {"stock_item_name", "line_amount", "picked_amount"}),
    ("invoice_sales_fact", "invoice_line_id", {"stock_item_name", "line_amount"})])
def test_lines_are_shuffled_three_times_without_names_of_items(spark, root, name, line, added):
    """To drop repeats, to meet their order or invoice, and to be dealt out by month."""
    built = getattr(facts, name)(load_tables(spark, f"{root}/sf0.001"), dealt=True)
    moved = [(by, columns) for by, columns in _shuffled(spark, built) if line in columns]
    assert len(moved) == 3 and sum("rangepartitioning" in by for by, _ in moved) == 1
    assert not any(columns & added for _, columns in moved) and added <= set(built.columns)


def test_order_sales_with_repeats_and_unknown_keys(spark):
    line = lambda i, order, item, price: {"order_line_id": i, "order_id": order, "stock_item_id": item, "quantity": 3, "picked_quantity": 2, "unit_price": price}
    lines = [line(1, 10, 7, D("1.50")), line(2, 10, 99, D("2.00")), line(3, 11, None, None), line(4, 12, 7, D("1.00")), line(5, 77, 7, D("1.00")), line(6, None, 7, D("1.00"))]
    t = tables(spark, order_lines=lines + lines[:3], stock_items=[{"stock_item_id": 7, "stock_item_name": "mug"}],
               customers=[{"customer_id": 1, "customer_name": "Ann", "delivery_city_id": 5}],
               sales_orders=[{"order_id": 10, "customer_id": 1, "order_date": dt.date(2015, 3, 9), "picking_completed_when": dt.datetime(2015, 3, 10)},
                             {"order_id": 11, "customer_id": 2, "order_date": dt.date(2015, 4, 30)}, {"order_id": 12, "order_date": dt.date(2015, 4, 1)}])
    out = tempfile.mkdtemp(prefix="fact-")
    built = facts.order_sales_fact(t, dealt=True)
    facts.write_by_month(built, out, "order_month", "order_line_id", dealt=True)
    columns = ["order_line_id", "order_month", "order_is_picked", "customer_name", "delivery_city_id", "stock_item_name", "line_amount", "picked_amount"]
    want = [(1, dt.date(2015, 3, 1), True, "Ann", 5, "mug", D("4.50"), D("3.00")), (2, dt.date(2015, 3, 1), True, "Ann", 5, None, D("6.00"), D("4.00")),
            (3, dt.date(2015, 4, 1), False, None, None, None, None, None), (4, dt.date(2015, 4, 1), False, None, None, "mug", D("3.00"), D("2.00"))]
    for rows in (spark.read.parquet(out), facts.order_sales_fact(t)):
        assert [tuple(r) for r in rows.select(*columns).orderBy("order_line_id").collect()] == want


def test_invoice_sales_with_repeats_and_unknown_keys(spark):
    line = lambda i, invoice, item, price: {"invoice_line_id": i, "invoice_id": invoice, "stock_item_id": item, "quantity": 3, "unit_price": price}
    lines = [line(1, 10, 7, D("1.50")), line(2, 10, 99, D("2.00")), line(3, 11, None, None), line(4, 12, 7, D("1.00")), line(5, 77, 7, D("1.00")), line(6, None, 7, D("1.00"))]
    t = tables(spark, invoice_lines=lines + lines[:3], stock_items=[{"stock_item_id": 7, "stock_item_name": "mug"}], customers=[{"customer_id": 1, "customer_name": "Ann"}],
               invoices=[{"invoice_id": 10, "customer_id": 1, "salesperson_person_id": 4, "invoice_date": dt.date(2015, 3, 9)},
                         {"invoice_id": 11, "customer_id": 2, "invoice_date": dt.date(2015, 4, 30)}, {"invoice_id": 12, "invoice_date": dt.date(2015, 4, 1)}])
    out = tempfile.mkdtemp(prefix="fact-")
    built = facts.invoice_sales_fact(t, dealt=True)
    facts.write_by_month(built, out, "invoice_month", "invoice_line_id", dealt=True)
    columns = ["invoice_line_id", "invoice_month", "customer_name", "salesperson_person_id", "stock_item_name", "line_amount"]
    want = [(1, dt.date(2015, 3, 1), "Ann", 4, "mug", D("4.50")), (2, dt.date(2015, 3, 1), "Ann", 4, None, D("6.00")),
            (3, dt.date(2015, 4, 1), None, None, None, None), (4, dt.date(2015, 4, 1), None, None, "mug", D("3.00"))]
    for rows in (spark.read.parquet(out), facts.invoice_sales_fact(t)):
        assert [tuple(r) for r in rows.select(*columns).orderBy("invoice_line_id").collect()] == want
