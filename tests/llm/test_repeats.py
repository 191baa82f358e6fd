import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import jobs, repeats


def brute_force(texts, length):
    """Removed runs and remaining bytes of each text."""
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = (len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g))
    return out


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([b"a", b"b", b"ab", b"\x00", b"\xff", b"abcabcabc", b"bbbbbb"]), min_size=1, max_size=40))
def test_suffix_array_and_common_prefixes(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    array = repeats.suffix_array(data, len(text))
    assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    got = repeats.permuted_common_prefixes(data, array, len(text))
    for a, b in zip(array[:-1].tolist(), array[1:].tolist()):
        n = 0
        while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
            n += 1
        assert got[b] == n


@pytest.mark.parametrize("tile", [4000, 3])
def test_removal_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(repeats, "TILE", tile)
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeé ") for _ in range(r.randrange(1, 9)))
    passage = [" ".join(word() for _ in range(n)) for n in (20, 30, 60, 90, 200, 500)]
    texts = {i: " ".join(r.choice(passage) if r.random() < 0.5 else " ".join(word() for _ in range(40)) for _ in range(r.randrange(6))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "x" * 1500, 103: "x" * 150, 104: texts[5], 105: texts[5], 106: "ab" * 150 + "c", 107: "z" + "ab" * 150 + "d"}
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in texts.items()], "doc_id long, text string, start int, spans string")
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in repeats.remove_repeats(docs.repartition(3), 150).collect()}
    assert got == brute_force({i: (t or "").encode() for i, t in texts.items()}, 150)


def test_odd_and_empty_tables(spark, odd_docs):
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in repeats.remove_repeats(odd_docs).collect()}
    assert got == brute_force(texts, 400)
    assert repeats.remove_repeats(odd_docs.limit(0)).count() == 0


def test_remaining_text(spark, tmp_path):
    """The two documents share the last byte of the letter before the passage as well (made-up texts)."""
    passage = " ".join(f"word{i}" for i in range(70))
    texts = {1: "left é" + passage, 2: "kept ©" + passage + " end", 3: "alone \ufffd é", 4: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in jobs.remove_repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {1: "left ", 2: "kept  end", 3: "alone \ufffd é", 4: ""}


def test_texts_are_shuffled_once(spark, small_docs):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        done = repeats.remove_repeats(small_docs)
        done.collect()
        plan = done._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(name, before)
    assert "ReusedExchange [doc_id" in plan
