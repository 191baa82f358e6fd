"""Column helpers against plain-Python versions over many generated cases (one Spark job each)."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.functions import RUSSIAN_MONTH_NAMES, bracket_label, month_name_ru, year_third
from ledgerline.operators.positions import tile
from ledgerline.plans.common import mean_price


def _label(s):
    t = s.rstrip(" ")
    p = t.find("(") + 1
    n = len(t) - p - 1
    return t[p:p + n] if n > 0 else ""


def test_bracket_label_matches_python(spark):
    rng = random.Random(7)
    names = ["".join(rng.choice("ab( ),é") for _ in range(rng.randint(0, 12))) for _ in range(2000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(names)], "i int, s string")
    got = {r.i: r.label for r in df.select("i", bracket_label(F.col("s")).alias("label")).collect()}
    assert got == {i: _label(s) for i, s in enumerate(names)}


def _ntile(n, k):
    q, r = divmod(n, k)
    out = []
    for bucket in range(1, k + 1):
        out += [bucket] * (q + (1 if bucket <= r else 0))
    return out[:n]


def test_tile_matches_ntile(spark):
    cases = [(n, k) for n in range(1, 80) for k in (1, 2, 3, 7, 30, 100)]
    rows = [(n, k, p) for n, k in cases for p in range(n)]
    df = spark.createDataFrame(rows, "n long, k int, p long")
    got = {}
    for k in (1, 2, 3, 7, 30, 100):
        part = df.where(F.col("k") == k).select("n", "p", tile(F.col("p"), F.col("n"), k).alias("t")).collect()
        for r in part:
            got[(r.n, k, r.p)] = r.t
    assert got == {(n, k, p): _ntile(n, k)[p] for n, k, p in rows}


def test_mean_price_rounds_like_decimal_half_up(spark):
    rng = random.Random(11)
    groups = {g: [Decimal(rng.randint(0, 40000)) / 100 if rng.random() > 0.1 else None
                  for _ in range(rng.randint(1, 9))] for g in range(800)}
    rows = [(g, p) for g, prices in groups.items() for p in prices]
    df = spark.createDataFrame(rows, "g int, price decimal(18,2)")
    agg = df.groupBy("g").agg(F.sum("price").alias("s"), F.count("price").alias("c"))
    got = {r.g: r.m for r in agg.select("g", mean_price("s", "c").alias("m")).collect()}
    expected = {}
    for g, prices in groups.items():
        known = [p for p in prices if p is not None]
        expected[g] = (sum(known) / len(known)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if known else None
    assert got == expected


def test_calendar_helpers_for_every_month(spark):
    days = [dt.date(2015, m, 1 + (m * 3) % 28) for m in range(1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(month_name_ru(F.col("d")).alias("n"), year_third(F.col("d")).alias("t")).collect()
    assert [r.n for r in rows] == list(RUSSIAN_MONTH_NAMES)
    assert [r.t for r in rows] == [1, 1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3]
