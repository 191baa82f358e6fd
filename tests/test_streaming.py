"""Streams give the batch answer, survive a stop, and set late lines aside."""

import datetime as dt
import decimal
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans.statements import statement
from ledgerline.sources import load_tables
from ledgerline.sources.tables import SCHEMAS, table_path
from ledgerline.streaming import aggregates, lateness
from ledgerline.streaming.sources import read_table_stream
from tests.helpers import as_multiset, duckdb_rows


def _write_parts(table, folder, parts, extra_copies=0):
    """Split a table into arrival files (in stored order); the last file repeats some earlier rows."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1 and extra_copies:
            chunk = pa.concat_tables([chunk, table.slice(0, extra_copies)])
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _run_in_two_sessions(spark, updates_fn, files, source, keys, finish):
    """Run the stream over the first files, stop, add the rest, resume from the checkpoint."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    result = aggregates.StreamResult(f"{base}/ck", f"{base}/table", keys)
    half = len(files) // 2
    for batch in (files[:half], files[half:]):
        for path in batch:
            os.link(path, f"{source}/{os.path.basename(path)}")
        updates = updates_fn()
        aggregates.run_upsert(updates, result).awaitTermination()
    return finish(aggregates.read_result(spark, result, updates))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invoice_revenue_stream_resumes_and_matches_batch(spark, root, scale):
    folder = f"{root}/{scale}"
    parts = _write_parts(pq.read_table(table_path(folder, "invoice_lines")),
                         tempfile.mkdtemp(prefix="parts-"), 4, extra_copies=25)
    source = tempfile.mkdtemp(prefix="source-")
    invoices = load_tables(spark, folder).invoices
    got = _run_in_two_sessions(
        spark,
        lambda: aggregates.invoice_revenue_updates(read_table_stream(spark, source, "invoice_lines", batch_bytes=1), invoices),
        parts, source, ["month_start"], aggregates.invoice_revenue_table)
    columns, expected = duckdb_rows(folder, statement("invoice_revenue_stream"))
    assert got.columns == columns
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_customer_balance_stream_matches_batch(spark, root):
    folder = f"{root}/odd"
    parts = _write_parts(pq.read_table(table_path(folder, "customer_transactions")),
                         tempfile.mkdtemp(prefix="parts-"), 3, extra_copies=10)
    source = tempfile.mkdtemp(prefix="source-")
    got = _run_in_two_sessions(
        spark,
        lambda: aggregates.customer_balance_updates(read_table_stream(spark, source, "customer_transactions", batch_bytes=1)),
        parts, source, ["customer_id"], aggregates.customer_balance_table)
    _, expected = duckdb_rows(folder, statement("customer_balance_stream"))
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_item_units_stream_matches_batch(spark, root):
    folder = f"{root}/sf0.001"
    parts = _write_parts(pq.read_table(table_path(folder, "order_lines")),
                         tempfile.mkdtemp(prefix="parts-"), 3, extra_copies=10)
    source = tempfile.mkdtemp(prefix="source-")
    orders = load_tables(spark, folder).sales_orders
    got = _run_in_two_sessions(
        spark,
        lambda: aggregates.item_units_updates(read_table_stream(spark, source, "order_lines", batch_bytes=1), orders),
        parts, source, ["month_start", "stock_item_id"], aggregates.item_units_table)
    _, expected = duckdb_rows(folder, statement("item_units_stream"))
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_many_small_files_make_few_batches(spark, root):
    """200 files run in two batches, one for each start, and give the batch answer."""
    folder = f"{root}/sf0.001"
    parts = _write_parts(pq.read_table(table_path(folder, "customer_transactions")),
                         tempfile.mkdtemp(prefix="parts-"), 200, extra_copies=10)
    source, base = tempfile.mkdtemp(prefix="source-"), tempfile.mkdtemp(prefix="few-batches-")
    result = aggregates.StreamResult(f"{base}/ck", f"{base}/table", ["customer_id"])
    for batch in (parts[:100], parts[100:]):
        for path in batch:
            os.link(path, f"{source}/{os.path.basename(path)}")
        updates = aggregates.customer_balance_updates(read_table_stream(spark, source, "customer_transactions"))
        aggregates.run_upsert(updates, result).awaitTermination()
    assert sorted(n for n in os.listdir(result.table) if n.startswith("batch_id")) == ["batch_id=0", "batch_id=1"]
    got = aggregates.customer_balance_table(aggregates.read_result(spark, result, updates))
    _, expected = duckdb_rows(folder, statement("customer_balance_stream"))
    assert as_multiset(got.collect()) == as_multiset(expected)


def _line(line_id, invoice_id, qty, price, arrived):
    return (line_id, invoice_id, 1, "made-up test line", 1, qty, decimal.Decimal(price), decimal.Decimal("0.150"),
            decimal.Decimal("0"), decimal.Decimal("0"), decimal.Decimal("0"), arrived)


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_lateness_sets_late_lines_aside(spark, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    base = tempfile.mkdtemp(prefix="late-test-")
    source = f"{base}/source"
    invoices = spark.createDataFrame(
        [(1, dt.date(2015, 1, 10)), (2, dt.date(2015, 2, 3)), (3, dt.date(2015, 3, 9))],
        "invoice_id bigint, invoice_date date")
    # Made-up arrivals: January lines on time, a repeat, and one January line after January closed.
    files = [
        [_line(10, 1, 2, "5.00", dt.datetime(2015, 1, 11)), _line(11, 1, 1, "3.00", dt.datetime(2015, 1, 12))],
        [_line(11, 1, 1, "3.00", dt.datetime(2015, 1, 12)), _line(20, 2, 4, "1.00", dt.datetime(2015, 2, 5))],
        [_line(12, 1, 7, "2.00", dt.datetime(2015, 4, 20)), _line(30, 3, 1, "9.99", dt.datetime(2015, 4, 21)),
         _line(99, 42, 1, "1.00", dt.datetime(2015, 4, 21))],
        # Stamped in January but delivered last: it still counts in its month.
        [_line(13, 1, 1, "1.00", dt.datetime(2015, 1, 20))],
    ]
    schema = SCHEMAS["invoice_lines"]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{base}/f{i}")
        os.makedirs(source, exist_ok=True)
        produced = [p for p in os.listdir(f"{base}/f{i}") if p.endswith(".parquet")][0]
        os.link(f"{base}/f{i}/{produced}", f"{source}/part-{i}.parquet")
        os.utime(f"{source}/part-{i}.parquet", (time.time() + i, time.time() + i))
    classified = lateness.classify_lines(read_table_stream(spark, source, "invoice_lines", batch_bytes=1), invoices, 31)
    lateness.run_revenue_with_lateness(classified, f"{base}/months", f"{base}/late", f"{base}/ck").awaitTermination()
    months = {r.month_start: (r.lines, r.revenue, r.late_lines)
              for r in lateness.read_months(spark, f"{base}/months", f"{base}/late").collect()}
    assert months[dt.date(2015, 1, 1)] == (3, decimal.Decimal("14.00"), 1)
    assert months[dt.date(2015, 2, 1)] == (1, decimal.Decimal("4.00"), 0)
    assert months[dt.date(2015, 3, 1)] == (1, decimal.Decimal("9.99"), 0)
    assert len(months) == 3
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lateness_stream_resumes_and_loses_nothing(spark, root):
    folder = f"{root}/sf0.001"
    parts = _write_parts(pq.read_table(table_path(folder, "invoice_lines")),
                         tempfile.mkdtemp(prefix="parts-"), 4, extra_copies=0)
    invoices = load_tables(spark, folder).invoices

    def run(batches):
        base = tempfile.mkdtemp(prefix="late-run-")
        source = f"{base}/source"
        os.makedirs(source)
        for files in batches:
            for path in files:
                os.link(path, f"{source}/{os.path.basename(path)}")
            classified = lateness.classify_lines(read_table_stream(spark, source, "invoice_lines", batch_bytes=1), invoices, 31)
            lateness.run_revenue_with_lateness(classified, f"{base}/months", f"{base}/late",
                                               f"{base}/ck").awaitTermination()
        return lateness.read_months(spark, f"{base}/months", f"{base}/late")

    stopped = run([parts[:2], parts[2:]])
    straight = run([parts])
    assert as_multiset(stopped.collect()) == as_multiset(straight.collect())
    _, known = duckdb_rows(folder, """
        SELECT count(DISTINCT l.invoice_line_id) FROM invoice_lines l JOIN invoices i ON i.invoice_id = l.invoice_id""")
    totals = stopped.agg(F.sum("lines"), F.sum("late_lines")).first()
    assert totals[0] + totals[1] == known[0][0]


def test_month_merger_snapshots_keep_totals(spark):
    from ledgerline.streaming.sinks import latest_snapshot
    base = tempfile.mkdtemp(prefix="merger-")
    merge = lateness.month_merger(f"{base}/months", f"{base}/late", snapshot_every=2)
    schema = "invoice_line_id bigint, invoice_id bigint, quantity int, unit_price decimal(18,2), " \
             "arrived_at timestamp, month_start date, is_late boolean"
    jan, feb = dt.date(2015, 1, 1), dt.date(2015, 2, 1)
    batches = [[(1, 1, 1, decimal.Decimal("1.00"), dt.datetime(2015, 1, 2), jan, False)],
               [(2, 1, 2, decimal.Decimal("1.00"), dt.datetime(2015, 1, 3), jan, False)],
               [(3, 2, 1, decimal.Decimal("5.00"), dt.datetime(2015, 2, 3), feb, False)],
               [(4, 1, 1, decimal.Decimal("9.00"), dt.datetime(2015, 4, 3), jan, True)],
               [(5, 2, 1, decimal.Decimal("1.00"), dt.datetime(2015, 2, 9), feb, False)]]
    for batch_id, rows in enumerate(batches):
        merge(spark.createDataFrame(rows, schema), batch_id)
    assert latest_snapshot(spark, f"{base}/months") == 4
    months = {r.month_start: (r.lines, r.revenue, r.late_lines)
              for r in lateness.read_months(spark, f"{base}/months", f"{base}/late").collect()}
    assert months == {jan: (2, decimal.Decimal("3.00"), 1), feb: (2, decimal.Decimal("6.00"), 0)}
