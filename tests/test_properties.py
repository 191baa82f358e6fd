"""Equivalences, determinism under repartitioning, plan shapes and sink idempotency."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.running import running_sum_within
from ledgerline.plans import people, sales
from ledgerline.sources import Tables, load_tables
from ledgerline.sources.tables import TABLE_NAMES
from ledgerline.streaming.sinks import read_upserted, write_batch
from tests.helpers import as_multiset

WRITES = {"load_wholesale_tables", "invoice_sales_fact", "order_sales_fact", "invoice_totals",
          "orphan_order_lines", "orphan_invoice_lines", "invoice_revenue_stream", "customer_balance_stream",
          "item_units_stream", "invoice_revenue_stream_watermarked", "uninvoiced_orders_stream"}
BATCH = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
               and getattr(jobs, n).__module__ == jobs.__name__ and n not in WRITES)


def test_running_revenue_forms_agree_when_customers_are_known(spark, root):
    t = load_tables(spark, f"{root}/sf0.01")
    known = t.invoices.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    t2 = Tables.from_frames(spark, invoices=known, invoice_lines=t.invoice_lines, customers=t.customers)
    assert as_multiset(sales.running_revenue_join(t2).collect()) == \
        as_multiset(sales.running_revenue_window(t2).collect())


def test_not_exists_equals_not_in_without_nulls(spark, root):
    t = load_tables(spark, f"{root}/sf0.01")
    for day in ("2015-07-04", "2014-02-11", "2016-05-30"):
        assert as_multiset(people.idle_salespeople(t, day).collect()) == \
            as_multiset(people.idle_salespeople_not_in(t, day).collect())


@pytest.mark.parametrize("name", ["customer_top_item_prices", "customer_top_price_levels", "monthly_top_items",
                                  "customer_running_balance", "item_window_profile", "last_sale_per_salesperson",
                                  "premium_item_cities", "salesperson_monthly_ranking", "month_of_year_totals"])
def test_results_survive_repartitioned_input(spark, root, name):
    from ledgerline.plans import catalog, customers, orders
    report = next(getattr(m, name) for m in (sales, customers, orders, catalog) if hasattr(m, name))
    base = load_tables(spark, f"{root}/odd")
    shuffled = Tables.from_frames(spark, **{n: base[n].repartition(7, F.rand(3)) for n in TABLE_NAMES})
    assert as_multiset(report(base).collect()) == as_multiset(report(shuffled).collect())


@pytest.mark.parametrize("name", BATCH)
def test_plans_have_no_pairwise_joins_or_python(spark, root, name):
    df = getattr(jobs, name)(spark, f"{root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_changelog_replay_overwrites_only_its_batch(spark):
    path = tempfile.mkdtemp(prefix="changelog-")
    rows = "k int, v int"
    write_batch(spark.createDataFrame([(1, 10), (2, 20)], rows), path, 0)
    write_batch(spark.createDataFrame([(1, 11)], rows), path, 1)
    write_batch(spark.createDataFrame([(1, 12)], rows), path, 1)  # a replay of batch 1
    empty = spark.createDataFrame([], rows)
    got = {r.k: r.v for r in read_upserted(spark, path, ["k"], empty).collect()}
    assert got == {1: 12, 2: 20}
    assert read_upserted(spark, tempfile.mkdtemp(prefix="none-") + "/missing", ["k"], empty).count() == 0


def test_changelog_snapshots_bound_reads_and_keep_values(spark):
    import os
    from ledgerline.streaming.sinks import SNAPSHOTS, latest_snapshot, read_changelog, resolve_latest, upsert_writer
    path = tempfile.mkdtemp(prefix="snapshots-")
    write = upsert_writer(path, ["k"], snapshot_every=2)
    rows = "k int, v int"
    batches = [[(1, 1), (2, 1)], [(1, 2)], [(3, 1)], [(2, 5)], [(1, 9)]]
    for batch_id, batch in enumerate(batches):
        write(spark.createDataFrame(batch, rows), batch_id)
    write(spark.createDataFrame(batches[2], rows), 2)  # a replayed batch rewrites the same snapshot
    assert sorted(os.listdir(f"{path}/{SNAPSHOTS}")) == ["batch_id=2", "batch_id=4"]
    assert latest_snapshot(spark, path) == 4
    assert read_changelog(spark, path).count() == 3
    got = {r.k: r.v for r in read_upserted(spark, path, ["k"], spark.createDataFrame([], rows)).collect()}
    assert got == {1: 9, 2: 5, 3: 1}
    before = {r.k: r.v for r in resolve_latest(read_changelog(spark, path, before_batch=4), ["k"]).collect()}
    assert before == {1: 2, 2: 5, 3: 1}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["last_sale_per_salesperson", "last_order_per_customer"])
def test_latest_per_group_needs_no_window(spark, root, name):
    assert "Window" not in _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))


def test_running_balance_windows_are_split_by_customer(spark, root):
    windows = [line for line in _plan(jobs.customer_running_balance(spark, f"{root}/sf0.001")).splitlines()
               if "Window [" in line]
    assert windows and all("customer_id" in line.split("], [", 1)[1] for line in windows)
    assert any("transaction_date" in line.split("], [", 1)[1] for line in windows)


def test_running_sums_without_null_keys_shuffle_the_rows_once(spark):
    """The sums are the same, also of rows without a bucket or a value."""
    rows = spark.createDataFrame([(i, i % 3, i % 7 or None, i * i % 11 - 4 if i % 5 else None) for i in range(200)], "id int, k int, day int, value int")
    summed = [running_sum_within(rows, ["k"], "day", ["id"], "value", "upto", null_keys) for null_keys in (True, False)]
    plans = [spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted") for df in summed]
    assert as_multiset(summed[0].collect()) == as_multiset(summed[1].collect())
    assert [len(re.findall(r"\) Exchange\nInput \[\d+\]: \[id#", plan)) for plan in plans] == [2, 1]


@pytest.mark.parametrize("name", ["customer_top_price_levels", "customer_top_item_prices"])
def test_dearest_purchases_read_the_lines_once(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    assert plan.count("invoice_lines.parquet") == 1 and "WindowGroupLimit" in plan
