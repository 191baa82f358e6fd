import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import context, jobs


def plain_tree(texts):
    """The same model written out node by node: the score of each of ``texts`` (words, whether it trains)."""
    counts = defaultdict(lambda: [0, 0])

    def steps(words):
        text = b" " * context.DEPTH + b"".join(w + b" " for w in [*words, b""])
        for i in range(context.DEPTH, len(text)):
            for k in range(8):
                yield text[:i][::-1][:context.DEPTH], (k, text[i] >> (8 - k)), text[i] >> (7 - k) & 1

    for words, train in texts:
        for before, bits, bit in steps(words) if train else ():
            for d in range(context.DEPTH + 1):
                counts[before[:d], bits][bit] += 1
    children = defaultdict(set)
    for before, bits in counts:
        if before:
            children[before[:-1], bits].add((before, bits))

    def estimate(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def weighted(node):
        if len(node[0]) == context.DEPTH:
            return estimate(node)
        return np.logaddexp(estimate(node), sum(weighted(c) for c in children[node])) - math.log(2)

    def chance(before, bits, bit, d):
        node = before[:d], bits
        own = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
        if d == context.DEPTH or not sum(counts[before[:d + 1], bits]):
            return own
        share = math.exp(estimate(node) - math.log(2) - weighted(node))
        return share * own + (1 - share) * chance(before, bits, bit, d + 1)

    return [sum(math.log10(chance(*s, 0)) for s in steps(words)) for words, _ in texts]


@pytest.mark.parametrize("size", [1 << 24, 40])
def test_scores_equal_the_plain_tree(spark, monkeypatch, size):
    """With one block and part, and with several of each; the last text's word order is that of no training text."""
    monkeypatch.setattr(context, "BLOCK_BYTES", size)
    monkeypatch.setattr(context, "PART_BYTES", size)
    texts = ["the other then the", "then the other", "\u00e9t\u00e9 aaaaaaaaaaaaa", "", None, "the other then the", "new the", "other the then the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in context.score(docs, F.col("doc_id") < 6).collect()}
    expected = plain_tree([((t or "").encode().split(), i < 6) for i, t in enumerate(texts)])
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-5)
    assert got[7] < got[0]


def test_texts_travel_packed(spark, small_docs):
    """Texts are packed where they are read; no shuffle carries them row by row."""
    done = context.score(small_docs, F.lit(True))
    plan = done._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and not re.search(r"\btext#\d", plan)


def test_packed_grams_are_found_again():
    grams = np.unique(np.random.default_rng(5).integers(0, 2**64, 5000, np.uint64) >> np.repeat(np.arange(0, 50, 10), 1000).astype(np.uint64))
    for some in (grams, grams[:1], grams[-1:]):
        assert np.array_equal(context.unpack_sorted(context.pack_sorted(some)), some)
        assert np.array_equal(context.Places(some).find(some[::-1]), np.arange(len(some))[::-1])


@pytest.mark.parametrize("block_bytes", [1 << 25, 1000])
def test_base_scores_and_odd_rows(spark, odd_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(context, "BLOCK_BYTES", block_bytes)
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in odd_docs.collect()}
    train = Counter(t for i, ts in tokens.items() if i % 3 for t in ts)
    total, distinct = sum(train.values()), len(train)
    got = {r.doc_id: r for r in context.score(odd_docs, F.col("doc_id") % 3 != 0).collect()}
    assert got.keys() == tokens.keys()
    for i, ts in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 0, len(ts), sum(train[t] > 0 for t in ts), total)
        assert r.base_score == pytest.approx(sum(math.log10((train[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in ts))
        assert r.score < 0
    assert context.score(odd_docs.limit(0), F.lit(True)).count() == 0


def test_held_out_texts(spark, root):
    """The model beats word frequencies on texts it has not seen, and finds them likelier than the same words shuffled."""
    rows = jobs.score_language(spark, f"{root}/sf0.1").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_shuffled_words_score_worse(spark, small_docs):
    shuffled = small_docs.select((-F.col("doc_id") - 1).alias("doc_id"), F.array_join(F.shuffle(F.split("text", r"\s+"), F.lit(7)), " ").alias("text"))
    rows = context.score(small_docs.select("doc_id", "text").union(shuffled).where("text is not null"), F.col("doc_id") % 10 > 0).collect()
    score = {r.doc_id: r.score for r in rows}
    held = [i for i in score if i >= 0 and i % 10 == 0]
    assert sum(score[i] for i in held) > sum(score[-i - 1] for i in held)
