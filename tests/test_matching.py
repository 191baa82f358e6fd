"""Nearest matches, payments, duplicates of customers and chains of orders, each against a plain search (made-up rows)."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.asof import match_nearest
from ledgerline.plans import customers, ledger, orders
from tests.tables import tables


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("or_equal", [False, True])
def test_nearest_match_with_a_hot_key(spark, later, or_equal):
    r = random.Random(4)
    key = lambda: r.choice([1] * 8 + [2, 3, None])
    left = [(i, key(), r.randrange(200)) for i in range(500)]
    right = sorted({(key(), r.randrange(200)) for _ in range(60)}, key=str)

    def nearest(k, at):
        beyond = (lambda x: x > at) if later else (lambda x: x < at)
        fits = [x for other, x in right if k is not None and other == k and (beyond(x) or (or_equal and x == at))]
        return (min if later else max)(fits, default=None)

    a = spark.createDataFrame(left, "id int, k int, at int").repartition(5)
    b = spark.createDataFrame([(k, at, at) for k, at in right], "k int, at int, value int")
    got = {r.id: r.value for r in match_nearest(a, b, "k", "at", later, or_equal).select("id", "match.value").collect()}
    assert got == {i: nearest(k, at) for i, k, at in left}


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("or_equal", [False, True])
def test_both_tables_are_matched_in_one_pass(spark, later, or_equal):
    """As by two passes; of two rows at the same place only one finds the other."""
    r = random.Random(5)
    side = lambda n: spark.createDataFrame(sorted({(r.choice([1] * 8 + [2, 3]), r.randrange(400)) for _ in range(n)}), "k int, at int").repartition(5)
    a, b = side(300), side(60)
    once = lambda left, right, equal: [((x.k, x["at"]), x.match and tuple(x.match)) for x in match_nearest(left, right, "k", "at", later, equal).collect()]
    want = once(a, b, or_equal) + [(match, own) for own, match in once(b, a, not or_equal)]
    got = match_nearest(a, b, "k", "at", later, or_equal, both=True).collect()
    assert sorted(((x.left and tuple(x.left), x.match and tuple(x.match)) for x in got), key=str) == sorted(want, key=str)


def test_payments_settle_charges_cent_by_cent(spark):
    """One customer holds most rows; payments before charges, equal sums and leftovers occur."""
    r = random.Random(8)
    rows = [(i, r.choice([1] * 6 + [2, 3]), dt.date(2015, 1, 1) + dt.timedelta(r.randrange(40)), r.choice([-3, -2, -1, 0, 1, 2, 4])) for i in range(400)]
    made = [{"customer_transaction_id": i, "customer_id": c, "transaction_date": day, "transaction_amount": D(a) / 100} for i, c, day, a in rows]
    want = {}
    for customer in (1, 2, 3):
        own = sorted((x for x in rows if x[1] == customer), key=lambda x: (x[2], x[0]))
        cents = [[i for i, _, _, a in own for _ in range(max(0, sign * a))] for sign in (1, -1)]
        for pair in zip(*cents):
            want[pair] = want.get(pair, 0) + 1
    got = ledger.payment_allocation(tables(spark, customer_transactions=made + made[:50])).collect()
    assert {(x.charge_id, x.payment_id): int(x.amount * 100) for x in got} == want and len(got) == len(want)


def test_payments_of_unknown_customers_days_and_amounts(spark):
    row = lambda i, customer, day, amount: {"customer_transaction_id": i, "customer_id": customer, "transaction_date": day and dt.date(2015, 1, day), "transaction_amount": amount and D(amount)}
    rows = [row(1, 1, 5, "3.00"), row(2, 1, None, "2.00"), row(3, 1, 1, "-4.00"), row(4, 1, 2, None), row(5, 1, 3, "0.00"), row(6, None, 1, "5.00"), row(7, None, 2, "-5.00"), row(8, 2, 1, "1.00")]
    got = ledger.payment_allocation(tables(spark, customer_transactions=rows + rows)).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 1, D("2.00")), (2, 3, 1, D("2.00"))]  # without a day comes first


def test_likely_duplicates_of_customers(spark):
    r = random.Random(6)
    names = ["".join(r.choices("ab é", k=r.randint(0, 5))) for _ in range(150)] + ["Tailspin  Toys", " tailspin toys", "TAILSPIN TOY", "Tailspin Töys"]
    made = [{"customer_id": 500 - i, "delivery_city_id": i % 2, "customer_name": n} for i, n in enumerate(names)]
    plain = {c["customer_id"]: (c["delivery_city_id"], " ".join(c["customer_name"].lower().split())) for c in made}

    def near(a, b):
        if a[0] != b[0] or abs(len(a[1]) - len(b[1])) > 1:
            return False
        a, b = sorted((a[1], b[1]), key=len)
        return a == b or any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))

    master = {c: c for c in plain}
    changed = True
    while changed:
        changed = False
        for a in plain:
            for b in plain:
                if master[b] < master[a] and near(plain[a], plain[b]):
                    master[a], changed = master[b], True
    size = {m: list(master.values()).count(m) for m in master.values()}
    got = customers.customer_master(tables(spark, customers=made)).collect()
    assert sorted(map(tuple, got)) == sorted((c, m, size[m]) for c, m in master.items())


def test_more_names_are_compared_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(customers, "TASK_NAMES", 100)
    names = spark.createDataFrame([(1, f"made up name {i:04}", i) for i in range(200)], "city int, name string, id int")
    found = customers.near_names(names)
    rows = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) > 10 and max(r["count"] for r in rows) < 400
    assert {tuple(x) for x in found.collect()} >= {(i, i - 1) for i in range(1, 200, 10)}


def test_chains_of_backorders(spark):
    """A chain of 3,000 orders, shared tails, circles with and without a way in, unknown and own orders as successors."""
    after = {i: i + 1 for i in range(1, 3000)} | {5001: 2500, 5002: 5001}
    after |= {6001: 6002, 6002: 6003, 6003: 6001, 6004: 6002, 6005: 6004, 7001: 7002, 7002: 7001, 8001: 8001, 8002: 8001, 9001: 99999}
    ids = sorted(set(after) | {3000, 10000})
    named = {b for a, b in after.items() if a != b}
    want = []
    for first in ids:
        if first not in named:
            chain = [first]
            while after.get(chain[-1]) in ids and after[chain[-1]] not in chain:
                chain.append(after[chain[-1]])
            if len(chain) > 1:
                want.append((first, chain[-1], len(chain)))
    made = [{"order_id": i, "backorder_order_id": after.get(i), "order_date": dt.date(2015, 1, 1)} for i in ids]
    got = orders.backorder_chains(tables(spark, sales_orders=made)).select("first_order_id", "last_order_id", F.col("orders")).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert (1, 3000, 3000) in want and (6005, 6001, 5) in want
