import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.rules import binomial_tail, judge, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}))


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_measures_equal_a_plain_count(request, table):
    docs = request.getfixturevalue(table)
    want = {r.doc_id: counts(r.text) for r in docs.collect()}
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measure(docs).collect()}
    assert got == want


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.1), (3, 50, 0.02), (40, 20000, 0.004), (9, 9, 0.5)])
def test_binomial_tail_is_exact(spark, k, n, p):
    want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p) + (n - j) * math.log1p(-p))
               for j in range(k + 1))
    got = spark.range(1).select(binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
    assert got == pytest.approx(want, rel=1e-6)


def test_rules_reject_junk_and_keep_clean_text(spark):
    clean, junk = "a calm line of {} plain words that says nothing twice at all", "### {} *** $$$ %%% ||| &&& <<< >>> ### *** $$$"
    rows = [(i, (junk if i % 10 == 0 else clean).format(i), None if i % 2 else "en") for i in range(30000)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit("clash"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert kept == {i: i % 10 != 0 for i in range(30000)}


def test_a_few_hundred_labels_are_enough(spark):
    """Four languages with 225 good documents each, and one with 100, which can't prove any cutoff."""
    clean, junk = "a calm line of {} plain words that says nothing twice at all", "### {} *** $$$ %%% ||| &&& <<< >>> ### *** $$$"
    langs = [lang for lang in ("de", "en", "es", "fr") for _ in range(250)] + ["it"] * 110
    rows = [(i, (junk if i % 10 == 0 else clean).format(i), lang) for i, lang in enumerate(langs)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert kept == {i: i % 10 != 0 or lang == "it" for i, lang in enumerate(langs)}


def test_all_rules_together_share_the_limit(spark):
    """Symbols, capitals and exclamation marks in 1% of the good documents each: a limit of 2% has no room for all three."""
    clean = "a calm line of {} plain words that says nothing twice at all"
    odd = {0: clean + " ####################", 1: clean.upper(), 2: clean + " !!!!!!!!!!!!!!!!!!!!"}
    rows = [(i, odd.get(i % 100, clean).format(i), "en") for i in range(5000)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = judge(docs, docs.select("doc_id", F.lit(1).alias("quality"))).collect()
    assert sum(not r.kept for r in got) <= 0.02 * len(rows)


def test_without_labels_only_the_base_rules_reject(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    got = judge(odd, none).collect()
    assert len(got) == odd_docs.count() and all(r.kept != r.base_failed for r in got)
    assert judge(odd.limit(0), none).count() == 0
