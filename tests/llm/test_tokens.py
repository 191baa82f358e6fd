import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.encoding import encode
from ledgerline.llm.packing import best_fit_decreasing, pack
from ledgerline.llm.wordbpe import tokenizer_path


@pytest.fixture(scope="module")
def whole():
    t = Tokenizer.from_file(tokenizer_path())
    t.no_truncation()
    t.no_padding()
    return t


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_encoding_equals_the_tokenizer(request, whole, table):
    docs = request.getfixturevalue(table)
    want = {r.doc_id: whole.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    got = {r.doc_id: r for r in encode(docs).collect()}
    assert got.keys() == want.keys()
    for doc, ids in want.items():
        assert np.frombuffer(got[doc].ids, "<u4").tolist() == ids, doc
        assert bytes(got[doc].decoded).decode() == whole.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("table", ["odd_docs", "small_docs"])
def test_packing_places_every_id_once(request, whole, table):
    docs = request.getfixturevalue(table)
    pieces = pack(docs.repartition(2)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in docs.collect():
        ids = whole.encode(r.text or "", add_special_tokens=False).ids + [2]
        at = 0
        for p in sorted(by_doc.pop(r.doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    assert not by_doc
    for ps in by_sequence.values():
        at = 0
        for p in sorted(ps, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 4096


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_best_fit_takes_the_tightest_window(lengths):
    lengths = sorted(lengths, reverse=True)
    window, offset = best_fit_decreasing(np.array(lengths, np.int64), 40)
    room: dict[int, int] = {}
    for n, w, o in zip(lengths, window.tolist(), offset.tolist()):
        fitting = [r for r in room.values() if r >= n]
        assert room.get(w, 40) == (min(fitting) if fitting else 40)
        assert o == 40 - room.get(w, 40)
        room[w] = room.get(w, 40) - n


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode(none).count() == pack(none).count() == 0
