"""Reports from stored invoice totals, written reports that are replaced, forecasts and streams in several batches."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import forecast, management, sales
from ledgerline.sources import Tables, load_tables
from ledgerline.streaming import aggregates, fulfilment
from ledgerline.streaming.sources import read_table_stream
from tests.helpers import as_multiset


@pytest.fixture(scope="module")
def stored_totals(spark, root):
    return jobs.invoice_totals(spark, f"{root}/sf0.01", tempfile.mkdtemp(prefix="totals-"))


@pytest.mark.parametrize("report", [sales.running_revenue_join, sales.running_revenue_window, sales.last_sale_per_salesperson,
                                    sales.salesperson_monthly_ranking, management.monthly_business_report])
def test_reports_are_the_same_from_stored_totals(spark, root, stored_totals, report):
    t = load_tables(spark, f"{root}/sf0.01")
    assert as_multiset(report(t, totals=stored_totals).collect()) == as_multiset(report(t).collect())


@pytest.mark.parametrize("name", ["monthly_business_report", "customer_statements"])
def test_a_rerun_replaces_the_report(spark, root, name):
    out = tempfile.mkdtemp(prefix="report-")
    getattr(jobs, name)(spark, f"{root}/sf0.01", out).collect()
    again = as_multiset(getattr(jobs, name)(spark, f"{root}/sf0.001", out).collect())
    assert again == as_multiset(getattr(jobs, name)(spark, f"{root}/sf0.001").collect())


def test_one_month_of_statements_can_be_read_alone(spark, root):
    out = tempfile.mkdtemp(prefix="statements-")
    month = jobs.customer_statements(spark, f"{root}/sf0.001", out).where("month_start = '2015-06-01'")
    assert spark.read.parquet(f"{out}/month_start=2015-06-01").count() == month.count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_the_last_month(spark, root, scale):
    """Over all items and the last three months, against each item's units of the month before them."""
    t = load_tables(spark, f"{root}/{scale}")
    last = t.invoices.join(t.invoice_lines, "invoice_id", "left_semi").agg(F.max("invoice_date")).first()[0].replace(day=1)
    before = forecast.sales_lines(t, "stock_item_id", "quantity").where(
        F.trunc("invoice_date", "month") == F.add_months(F.lit(last), -3)).groupBy("stock_item_id").agg(F.sum("quantity").alias("naive"))
    rows = forecast.item_demand_forecast(t).join(before, "stock_item_id", "left").collect()
    tested = [r for r in rows if r.units is not None]
    assert len(rows) == 4 * t.stock_items.count() and len(tested) == 3 * t.stock_items.count()
    assert sum((r.forecast_units - r.units) ** 2 for r in tested) <= sum(((r.naive or 0) - r.units) ** 2 for r in tested)


def test_later_sales_leave_earlier_forecasts(spark, root):
    t = load_tables(spark, f"{root}/sf0.01")
    late = t.invoices.where("invoice_date >= '2016-03-01'").select(F.col("invoice_id").alias("late_id"))
    lines = t.invoice_lines.join(late, F.col("invoice_id") == F.col("late_id"), "left").withColumn(
        "quantity", F.when(F.col("late_id").isNotNull(), F.col("quantity") * 7).otherwise(F.col("quantity"))).drop("late_id")
    changed = Tables.from_frames(spark, stock_items=t.stock_items, invoices=t.invoices, invoice_lines=lines)
    early = lambda x: as_multiset(forecast.item_demand_forecast(x).where("month_start < '2016-06-01'").select("stock_item_id", "month_start", "forecast_units").collect())
    assert early(t) == early(changed)


def test_uninvoiced_orders_do_not_depend_on_batches(spark, root):
    """Orders in many files, invoices in a few; the stream stops after the first files and goes on later."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    t = load_tables(spark, f"{root}/sf0.001")
    split = t.sales_orders.agg(F.percentile_approx(F.unix_micros(F.col("last_edited_when").cast("timestamp")), 0.5)).first()[0]
    early = F.unix_micros(F.col("last_edited_when").cast("timestamp")) < split
    result = aggregates.StreamResult(f"{folder}/checkpoint", f"{folder}/table", ["order_id"])
    for part, files in ((early, 3), (~early, 2)):
        t.sales_orders.where(part).repartition(files).write.mode("append").parquet(f"{folder}/orders")
        t.invoices.where(part).repartition(1).write.mode("append").parquet(f"{folder}/invoices")
        updates = fulfilment.order_invoice_updates(read_table_stream(spark, f"{folder}/orders", "sales_orders", batch_bytes=1),
                                                   read_table_stream(spark, f"{folder}/invoices", "invoices", batch_bytes=1))
        aggregates.run_upsert(updates, result).awaitTermination()
    got = fulfilment.uninvoiced_orders(aggregates.read_result(spark, result, updates)).collect()
    assert as_multiset(got) == as_multiset(jobs.uninvoiced_orders_stream(spark, f"{root}/sf0.001").collect())
    assert all(r.deadline > dt.datetime(2013, 1, 1) for r in got)
