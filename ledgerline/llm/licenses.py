"""Licence notices in documents, found by MinHash bands over text windows and verified by their shingles."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgerline.llm.common import slices, texts

#: Words in a shingle, and the share of a template's shingles that a match must contain.
SHINGLE, CONTAINED = 5, 0.8
#: A window with such a match is at least 0.6 similar to the template, so it shares
#: none of the bands with a chance of (1 - 0.6**2)**32, less than one in a million.
BANDS, ROWS = 32, 2

_random = np.random.default_rng(11)
_TIMES = _random.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(0, 2**63, BANDS * ROWS, np.uint64)
_MIX = _random.integers(0, 2**63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class BareHashes(dict):
    """Hashes of words without the punctuation around them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 3_000_000:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word.strip(b".,;:!?()[]{}<>\"'`*#/-"))
        return h


def shingles(words: np.ndarray) -> np.ndarray:
    """The hashes of each ``SHINGLE`` words in a row."""
    out = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
    for i, times in enumerate(_MIX):
        out += words[i:len(out) + i] * times
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


def bands(windows: np.ndarray) -> np.ndarray:
    """The band keys of each row of shingles."""
    low = np.stack([(windows * t + p).min(axis=1) for t, p in zip(_TIMES, _PLUS)], axis=1).reshape(-1, BANDS, ROWS)
    return low[:, :, 0] * _MIX[0] + low[:, :, 1] * _MIX[1] + np.arange(BANDS, dtype=np.uint64)


def standard_templates() -> list[tuple[str, str]]:
    """Name and text of the notices in ``licenses.csv``."""
    with (Path(__file__).parent / "licenses.csv").open(encoding="utf-8") as f:
        return [(r["license"], r["text"]) for r in csv.DictReader(f)]


class Scanner:
    """Looks a document's windows up in the bands of all templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.hashes = BareHashes()
        self.sets, self.index = [], defaultdict(set)
        for number, (_, text) in enumerate(templates):
            own = shingles(np.fromiter(map(self.hashes.__getitem__, text.encode().lower().split()), np.uint64))
            if not len(own):
                raise ValueError(f"a template needs {SHINGLE} words at least: {text!r}")
            self.sets.append(np.unique(own))
            for key in bands(own[None, :])[0].tolist():
                self.index[len(own), key].add(number)
        self.sizes = sorted({size for size, _ in self.index})
        self.any = np.unique(np.concatenate(self.sets))

    def scan(self, found: np.ndarray) -> dict[int, tuple[float, int]]:
        """For the shingles of a text: template numbers with the share contained and the first word of the window."""
        hits = np.concatenate([[0], np.cumsum(np.isin(found, self.any))])
        out: dict[int, tuple[float, int]] = {}
        if not hits[-1]:
            return out
        for size in self.sizes:
            last = max(0, len(found) - size)
            starts = np.unique(np.append(np.arange(0, last + 1, max(1, size // 10)), last))
            starts = starts[hits[np.minimum(starts + size, len(found))] > hits[starts]]
            for at in range(0, len(starts), 256):
                own = starts[at:at + 256]
                keys = bands(found[np.minimum(own[:, None] + np.arange(size), len(found) - 1)])
                for start, row in zip(own.tolist(), keys.tolist()):
                    for number in set().union(*(self.index.get((size, k), ()) for k in row)):
                        near = found[max(0, start - size // 5):start + size + size // 5]
                        share = np.isin(self.sets[number], near).mean()
                        if share >= CONTAINED and share > out.get(number, (0, 0))[0]:
                            out[number] = float(share), start
        return out


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices in each text: ``doc_id``, ``license``, ``template``, ``contained``, ``first_word``.

    ``templates`` are names and texts of at least five words (default: common
    notices).  One row per document and template of which the text has at least
    four fifths of the five-word shingles close together; letter case, white
    space and punctuation around words don't matter.  Texts without a notice,
    null and empty ones have no row; repeated rows are scanned each.
    """
    templates = standard_templates() if templates is None else templates
    schema = "doc_id long, license string, template int, contained double, first_word long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        for batch in slices(batches):
            words = [t.lower().split() for t in batch.column("text").to_pylist()]
            hashes = np.fromiter(map(scanner.hashes.__getitem__, chain.from_iterable(words)), np.uint64)
            every = shingles(hashes)
            stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
            hit = np.searchsorted(stops, np.flatnonzero(np.isin(every, scanner.any)), side="right")
            rows = []
            for i in np.unique(hit).tolist():
                own = every[stops[i] - len(words[i]):max(0, stops[i] - SHINGLE + 1)]
                rows += [(batch.column("doc_id")[i].as_py(), templates[k][0], k, share, at) for k, (share, at) in sorted(scanner.scan(own).items())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.int64()))],
                                                 ["doc_id", "license", "template", "contained", "first_word"])

    return texts(docs, id_col, text_col).mapInArrow(run, schema)
