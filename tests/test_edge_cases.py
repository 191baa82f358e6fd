"""Hand-worked cases for ties, peers, nulls, labels, rounding and gaps (rows are made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import bracket_label, month_name_ru
from ledgerline.operators.positions import global_position, tile
from ledgerline.operators.ranking import at_least_nth_value, top_n_per_group
from ledgerline.plans import catalog, customers, orders, people, sales
from tests.tables import tables

d = dt.date


@pytest.mark.parametrize("prices, expected", [([9, 8, 8, 7], (2, 3, 3)), ([9, 9, 8, 7], (2, 2, 3))])
def test_tie_modes(spark, prices, expected):
    df = spark.createDataFrame([(1, i, p) for i, p in enumerate(prices)], "g int, id int, price int")
    order = [F.col("price").desc()]
    counts = tuple(top_n_per_group(df, ["g"], order + ([F.col("id")] if mode == "exact" else []), 2, mode).count()
                   for mode in ("exact", "ties", "dense"))
    assert counts == expected
    assert at_least_nth_value(df, "price", 2).count() == expected[1]


def test_running_revenue_shares_month_total_with_peers(spark):
    t = tables(spark,
               customers=[{"customer_id": 1, "customer_name": "Shop"}],
               invoices=[{"invoice_id": i, "customer_id": 1, "invoice_date": day}
                         for i, day in [(1, d(2015, 1, 10)), (2, d(2015, 1, 20)), (3, d(2015, 2, 5))]],
               invoice_lines=[{"invoice_line_id": i, "invoice_id": i, "quantity": 1, "unit_price": D(v)}
                              for i, v in [(1, "10"), (2, "20"), (3, "5")]])
    for report in (sales.running_revenue_join, sales.running_revenue_window):
        got = {r.invoice_id: r.cumulative_total for r in report(t, since="2015-01-01").collect()}
        assert got == {1: D("30.00"), 2: D("30.00"), 3: D("35.00")}


def test_running_revenue_join_counts_unknown_customers(spark):
    t = tables(spark,
               customers=[{"customer_id": 1, "customer_name": "Shop"}],
               invoices=[{"invoice_id": 1, "customer_id": 1, "invoice_date": d(2015, 1, 10)},
                         {"invoice_id": 2, "customer_id": 99, "invoice_date": d(2015, 1, 11)}],
               invoice_lines=[{"invoice_line_id": 1, "invoice_id": 1, "quantity": 1, "unit_price": D("4")},
                              {"invoice_line_id": 2, "invoice_id": 2, "quantity": 1, "unit_price": D("6")}])
    assert [r.cumulative_total for r in sales.running_revenue_join(t).collect()] == [D("10.00")]
    assert [r.cumulative_total for r in sales.running_revenue_window(t).collect()] == [D("4.00")]


def test_not_in_and_not_exists_null_rules(spark):
    staff = [{"person_id": 1, "full_name": "A", "is_salesperson": True},
             {"person_id": 2, "full_name": "B", "is_salesperson": True}]
    day = d(2015, 7, 4)
    with_null = tables(spark, people=staff, invoices=[
        {"invoice_id": 1, "salesperson_person_id": 1, "invoice_date": day},
        {"invoice_id": 2, "salesperson_person_id": None, "invoice_date": day}])
    assert people.idle_salespeople_not_in(with_null, day).count() == 0
    assert [r.person_id for r in people.idle_salespeople(with_null, day).collect()] == [2]
    empty_day = tables(spark, people=staff, invoices=[])
    assert people.idle_salespeople_not_in(empty_day, day).count() == 2


def test_names_ignore_case_but_not_leading_spaces(spark):
    names = ["URGENT box", "animal hat", "toy animal", " Animal spaced", "Ürgent"]
    t = tables(spark, stock_items=[{"stock_item_id": i, "stock_item_name": n} for i, n in enumerate(names)])
    got = sorted(r.stock_item_name for r in catalog.items_by_name(t, "urgent", "Animal").collect())
    assert got == ["URGENT box", "animal hat"]


def test_bracket_labels_and_month_names(spark):
    df = spark.createDataFrame([("A (B, C)",), ("A (B) ",), ("Plain",), ("(",)], "s string")
    assert [r[0] for r in df.select(bracket_label(F.col("s"))).collect()] == ["B, C", "B", "Plai", ""]
    months = spark.createDataFrame([(d(2015, 1, 31),), (d(2015, 12, 1),)], "day date")
    assert [r[0] for r in months.select(month_name_ru(F.col("day"))).collect()] == ["Январь", "Декабрь"]


def test_mean_price_rounds_half_up(spark):
    t = tables(spark,
               invoices=[{"invoice_id": 1, "customer_id": 1, "invoice_date": d(2015, 3, 1)}],
               invoice_lines=[{"invoice_line_id": i, "invoice_id": 1, "quantity": 1, "unit_price": D(p) if p else None}
                              for i, p in enumerate(["0.00", "1.00", "1.00", None])])
    row = sales.monthly_price_and_revenue(t).collect()[0]
    assert row.avg_unit_price == D("0.666667") and row.revenue == D("2.00")


def test_transaction_counts_once_per_order_line(spark):
    t = tables(spark,
               invoices=[{"invoice_id": 7, "order_id": 70, "invoice_date": d(2015, 5, 2)}],
               order_lines=[{"order_line_id": i, "order_id": 70, "unit_price": D("2.00")} for i in range(3)]
               + [{"order_line_id": 0, "order_id": 70, "unit_price": D("2.00")}],
               customer_transactions=[{"customer_transaction_id": 1, "invoice_id": 7, "transaction_date": d(2015, 5, 3),
                                       "transaction_amount": D("100.00")}])
    row = sales.month_of_year_totals(t).collect()[0]
    assert (row.month, row.transaction_total, row.avg_unit_price) == (5, D("300.00"), D("2.000000"))


def test_calendar_sorts_date_text(spark):
    t = tables(spark,
               customers=[{"customer_id": 1, "customer_name": "Shop"}],
               sales_orders=[{"order_id": 1, "customer_id": 1, "order_date": d(2013, 1, 2)},
                             {"order_id": 2, "customer_id": 1, "order_date": d(2016, 2, 1)}],
               order_lines=[{"order_line_id": i, "order_id": i, "quantity": 30, "unit_price": D("1"),
                             "picking_completed_when": dt.datetime(2016, 3, 1)} for i in (1, 2)])
    assert [r.order_date_text for r in orders.order_calendar(t).collect()] == ["01.02.2016", "02.01.2013"]


def test_item_lookup_needs_exactly_one_match(spark):
    items = [{"stock_item_id": 1, "stock_item_name": "Mug "}, {"stock_item_id": 2, "stock_item_name": "MUG"}]
    t = tables(spark, stock_items=items,
               customers=[{"customer_id": 5, "customer_name": "Shop"}],
               sales_orders=[{"order_id": 1, "customer_id": 5}],
               order_lines=[{"order_line_id": 1, "order_id": 1, "stock_item_id": 1}])
    assert orders.item_buyers(t, "nothing").count() == 0
    with pytest.raises(Exception):
        orders.item_buyers(t, "mug").collect()
    single = tables(spark, stock_items=items[:1], customers=[{"customer_id": 5, "customer_name": "Shop"}],
                    sales_orders=[{"order_id": 1, "customer_id": 5}],
                    order_lines=[{"order_line_id": 1, "order_id": 1, "stock_item_id": 1}])
    assert [r.customer_id for r in orders.item_buyers(single, "MUG").collect()] == [5]


def test_unpicked_order_keeps_invoice_with_null_picked_total(spark):
    t = tables(spark,
               invoices=[{"invoice_id": 1, "order_id": 10, "invoice_date": d(2015, 1, 1), "salesperson_person_id": 3}],
               invoice_lines=[{"invoice_line_id": 1, "invoice_id": 1, "quantity": 100, "unit_price": D("300")}],
               sales_orders=[{"order_id": 10, "picking_completed_when": None}],
               order_lines=[{"order_line_id": 1, "order_id": 10, "picked_quantity": 5, "unit_price": D("1")}])
    row = sales.invoice_vs_picked(t).collect()[0]
    assert row.invoice_total == D("30000.00") and row.picked_total is None and row.salesperson_name is None


def test_tiles_match_ntile(spark):
    df = spark.range(65).select(F.col("id").alias("position"))
    got = [r[0] for r in df.orderBy("position").select(tile(F.col("position"), F.lit(65), 30)).collect()]
    sizes = [got.count(b) for b in range(1, 31)]
    assert sizes == [3] * 5 + [2] * 25


def test_global_position_equals_row_number(spark):
    rows = [(i, f"{chr(97 + i % 5)}{(i * 7919) % 101}") for i in range(300)] + [(300, None), (301, None)]
    df = spark.createDataFrame(rows, "id int, name string").withColumn("letter", F.substring("name", 1, 1))
    got = global_position(df, ["letter"], [F.col("name"), F.col("id")])
    expected = sorted(rows, key=lambda r: ((r[1] is not None), r[1] or "", r[0]))
    assert [r.id for r in got.orderBy("position").collect()] == [r[0] for r in expected]
    assert [r.position for r in got.orderBy("position").collect()] == list(range(len(rows)))


def test_prev2_keeps_stored_null_and_defaults_only_when_missing(spark):
    items = [{"stock_item_id": i, "stock_item_name": n, "typical_weight_per_unit": D("1")}
             for i, n in [(1, "a"), (2, "b"), (3, "c")]]
    got = {r.stock_item_id: r.prev2_item_name for r in catalog.item_window_profile(tables(spark, stock_items=items)).collect()}
    assert got == {1: "No items", 2: "No items", 3: "a"}


def test_month_gap_is_filled_with_zero(spark):
    t = tables(spark,
               invoices=[{"invoice_id": 1, "invoice_date": d(2015, 1, 5)}, {"invoice_id": 2, "invoice_date": d(2015, 3, 5)}],
               invoice_lines=[{"invoice_line_id": i, "invoice_id": i, "quantity": 1, "unit_price": D("5")} for i in (1, 2)])
    got = [(r.year, r.month, r.revenue) for r in
           sales.high_revenue_months_filled(t, threshold=1, start_month="2015-01", end_month="2015-03").collect()]
    assert got == [(2015, 1, D("5.00")), (2015, 2, D("0.00")), (2015, 3, D("5.00"))]


def test_pivot_gap_and_unpivot_nulls(spark):
    t = tables(spark,
               customers=[{"customer_id": i, "customer_name": f"Chain (Place {i})", "delivery_address_line1": "x",
                           "delivery_address_line2": None if i == 2 else "y", "postal_address_line1": "z",
                           "postal_address_line2": "w"} for i in range(2, 7)],
               invoices=[{"invoice_id": 1, "customer_id": 2, "invoice_date": d(2015, 1, 3)},
                         {"invoice_id": 2, "customer_id": 3, "invoice_date": d(2015, 1, 4)}])
    row = customers.monthly_customer_pivot(t).collect()[0]
    assert (row.month_start_text, row.label_1, row.label_2, row.label_3) == ("01.01.2015", 1, 1, 0)
    addresses = customers.customer_addresses(t, prefix="chain").where(F.col("customer_id") == 2).collect()
    assert [r.address_column for r in addresses] == ["delivery_address_line1", "postal_address_line1",
                                                     "postal_address_line2"]


def test_hot_customer_running_balance_equals_brute_force(spark):
    rows = [{"customer_transaction_id": i, "customer_id": 1 if i % 3 else 2,
             "transaction_date": d(2015, 1, 1 + i % 9), "transaction_amount": None if i % 11 == 0 else D(i)}
            for i in range(200)]
    got = {r.customer_transaction_id: r.running_balance
           for r in sales.customer_running_balance(tables(spark, customer_transactions=rows + rows[:5])).collect()}
    expected = {}
    for cust in (1, 2):
        total = D(0)
        for r in sorted((r for r in rows if r["customer_id"] == cust),
                        key=lambda r: (r["transaction_date"], r["customer_transaction_id"])):
            total += r["transaction_amount"] or 0
            expected[r["customer_transaction_id"]] = total
    assert got == expected


def test_running_balance_keeps_rows_with_null_keys(spark):
    rows = [{"customer_transaction_id": 1, "customer_id": None, "transaction_date": d(2015, 1, 1),
             "transaction_amount": D("2")},
            {"customer_transaction_id": 2, "customer_id": None, "transaction_date": d(2015, 1, 2),
             "transaction_amount": D("3")},
            {"customer_transaction_id": 3, "customer_id": 4, "transaction_date": None, "transaction_amount": D("1")}]
    got = {r.customer_transaction_id: r.running_balance
           for r in sales.customer_running_balance(tables(spark, customer_transactions=rows)).collect()}
    assert got == {1: D("2.00"), 2: D("5.00"), 3: D("1.00")}
