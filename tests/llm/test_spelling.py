import random
import re
import zlib
from collections import Counter

import pytest

from ledgerline.llm import spelling

SMALL = str.maketrans(spelling.CAPITALS, spelling.SMALL)


def one_edit(a, b):
    """Tries every edit of ``a``."""
    cuts = {a[:i] + a[i + 1:] for i in range(len(a))}
    return b in cuts or a in {b[:i] + b[i + 1:] for i in range(len(b))} or (
        len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def expected(counts):
    near = {w: [v for v in counts if v != w and one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("node_words", [1, 20, 20_000])
def test_equals_brute_force(spark, node_words, monkeypatch):
    """Made-up words of few letters, so that many are near each other, ties included, and some very long."""
    monkeypatch.setattr(spelling.near_words, "__defaults__", (node_words,))
    r = random.Random(5)
    words = {"".join(r.choices("abeéß", k=r.randint(5, 7))) for _ in range(150)} | {"e" * 60, "e" * 61, "e" * 30 + "n" + "e" * 29}
    counts = {w: r.choice([3, 3, 6, 7, 12, 24, 50]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert sorted(spelling.group_variants(table).collect()) == expected(counts)


def test_words_are_counted_with_misspellings(spark, odd_docs):
    got = {r.word: r.n for r in spelling.count_words(odd_docs, drop_one_in=3).collect()}
    want = Counter()
    for r in odd_docs.collect():
        for run in re.findall("[a-zÀ-ÿ]+", (r.text or "").translate(SMALL)):
            code = zlib.crc32(f"{r.doc_id}:{run}".encode())
            at = code % len(run)
            want[run[:at] + run[at + 1:] if code % 3 == 0 else run] += 1
    assert got == want


def test_rare_and_short_words_and_empty_tables(spark):
    table = spark.createDataFrame([("abcd", 9), ("abcde", 2), ("abcdef", 3)], "word string, n long")
    assert [tuple(r) for r in spelling.group_variants(table).collect()] == [("abcdef", None, "abcdef", 3, 0, None)]
    assert spelling.group_variants(table.limit(0)).collect() == []
