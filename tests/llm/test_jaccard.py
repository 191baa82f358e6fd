import random
import re

import numpy as np
import pytest

from ledgerline.llm import jaccard
from ledgerline.operators.components import components


def brute_force(texts, n=4, percent=85):
    """The component and the number of links of each text."""
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    near = {i: [j for j in sets if j != i and sets[i] and sets[j]
                and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in sets}
    least = {}
    for i in sorted(sets):
        todo = [i] if i not in least else []
        while todo:
            j = todo.pop()
            if j not in least:
                least[j] = i
                todo += near[j]
    return {i: (len(sets[i]), least[i], len(near[i])) for i in sets}


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def near_texts():
    rng = random.Random(5)
    texts = {}
    for length in (5, 12, 40, 200, 560, 900):
        for _ in range(4):
            base = [f"w{rng.randrange(3000)}" for _ in range(length)]
            for _ in range(12):
                texts[rng.randrange(10**9)] = edited(base, rng.randrange(1 + length // 40), rng).upper()
    return texts | dict(enumerate([None, "", "one", "ONE", "a b c", "A B  C\n", " ", "a b c d", "a b c d e"]))


@pytest.mark.parametrize("tile", [2000, 5])
def test_links_equal_brute_force(spark, near_texts, monkeypatch, tile):
    monkeypatch.setattr(jaccard, "TILE", tile)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in near_texts.items()], "doc_id long, text string, node int, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard.link(docs.repartition(3)).collect()}
    assert got == brute_force(near_texts)


def test_odd_and_empty_tables(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard.link(odd_docs).collect()}
    assert got == brute_force(texts)
    assert jaccard.link(odd_docs.limit(0)).count() == 0


def test_bands_find_pairs_at_the_bound():
    rng = np.random.default_rng(1)
    for size in (20, 100, 500, 520, 800, 5000):
        for _ in range(300):
            differ = int(size * 0.15)
            both = rng.integers(0, 2**64, size, np.uint64)
            a, b = np.sort(both), np.sort(both[differ:])
            assert np.intersect1d(jaccard.band_keys(a, 0.85), jaccard.band_keys(b, 0.85)).size


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 40)] + [(5, 5), (3, 2), (2, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(10, 40)]} | {2: 2, 3: 2}
