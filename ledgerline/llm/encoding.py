"""BPE encoding and decoding of whole documents with reuse of content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.common import slices, texts
from ledgerline.llm.wordbpe import WordTable, take_runs, tokenizer_path, word_table

SCHEMA = "doc_id long, ids binary, decoded binary"
#: A chunk ends after a word whose rolling hash is divisible by this, so after so many words on average.
CHUNK_WORDS = 48
#: Multiplier of the polynomial that identifies chunks.
BASE = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(codes: np.ndarray, doc_stops: np.ndarray, every: int = CHUNK_WORDS) -> np.ndarray:
    """The word counts after which chunks end: where the hash of the last three words says so, and at document ends."""
    h = (codes + np.uint64(1)) * BASE
    rolling = h.copy()
    rolling[1:] += h[:-1] * np.uint64(3)
    rolling[2:] += h[:-2] * np.uint64(9)
    cut = (rolling >> np.uint64(33)) % np.uint64(every) == 0
    cut[doc_stops[doc_stops > 0] - 1] = True
    return np.flatnonzero(cut) + 1


class ChunkEncoder:
    """Encodes each distinct chunk of a batch once and puts documents together from chunks."""

    def __init__(self, table: WordTable):
        self.table = table
        self.joined: dict[int, bool] = {}

    def join_holds(self, left: int, right: int) -> bool:
        """Whether encoding the two words at a chunk join together gives the ids of both apart."""
        a, b = self.table.words[left], self.table.words[right]
        ids = self.table.whole.encode((a + b" " + b).decode("utf-8", "replace"), add_special_tokens=False).ids
        return ids == self.table.ids(np.array([left, right])).tolist()

    def encode(self, docs: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        rows, n_words = self.table.rows(docs)
        if not len(rows):
            return [np.empty(0, np.uint32) for _ in docs]
        doc_stops = np.cumsum(n_words)
        codes = self.table.code[rows]
        stops = chunk_ends(codes, doc_stops)
        starts = np.concatenate([[0], stops[:-1]])
        powers = np.cumprod(np.full(int((stops - starts).max()), BASE))
        inside = np.arange(len(rows)) - np.repeat(starts, stops - starts)
        mixed = (rows.astype(np.uint64) + np.uint64(12345)) * np.uint64(0xC2B2AE3D27D4EB4F)
        key = np.add.reduceat((mixed ^ (mixed >> np.uint64(31))) * powers[inside], starts)
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        own = take_runs(rows, starts[first], (stops - starts)[first])
        chunk_ids = self.table.ids(own)
        ends = np.concatenate([[0], np.cumsum(self.table.count[own])])
        word_at = np.concatenate([[0], np.cumsum((stops - starts)[first])])
        begin, size = ends[word_at[:-1]], np.diff(ends[word_at])
        ids = take_runs(chunk_ids, begin[which], size[which])
        chunk_of_doc = np.searchsorted(stops, doc_stops, side="right")
        id_stops = np.concatenate([[0], np.cumsum(size[which])])[chunk_of_doc]
        out = np.split(ids, id_stops[:-1])
        for doc in self._broken(rows, stops, doc_stops):  # a join that changes ids: take the window as wide as the text
            out[doc] = np.array(self.table.whole.encode(docs[doc].decode("utf-8", "replace"),
                                                        add_special_tokens=False).ids, np.uint32)
        return out

    def _broken(self, rows: np.ndarray, stops: np.ndarray, doc_stops: np.ndarray) -> list[int]:
        """Documents with a chunk join at which separate encodings disagree with the joint one."""
        joins = np.setdiff1d(stops, doc_stops)
        if not len(joins):
            return []
        # words alike in their last and first ids join alike, so each such pair of ids is tried once
        left, right = rows[joins - 1], rows[joins]
        t = self.table
        pair = (np.where(t.count[left] > 0, t.flat[np.maximum(t.first[left] + t.count[left] - 1, 0)], 0).astype(np.int64) << 20
                | np.where(t.count[right] > 0, t.flat[np.minimum(t.first[right], t.used - 1)], 0))
        kinds, at, which = np.unique(pair, return_index=True, return_inverse=True)
        for k, i in zip(kinds.tolist(), at.tolist()):
            if k not in self.joined:
                self.joined[k] = self.join_holds(int(left[i]), int(right[i]))
        bad = np.array([not self.joined[k] for k in kinds.tolist()])[which]
        return np.unique(np.searchsorted(doc_stops, joins[bad], side="right")).tolist()


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts and decode the ids again: ``doc_id``, ``ids``, ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the UTF-8
    bytes of the decoded text.  Texts are cut into chunks where a rolling hash
    of their words says so, so equal passages give equal chunks in every
    document; each distinct chunk of a batch is encoded once, from words that
    the worker encodes once.  Chunk joins are checked against a joint encoding,
    and a document with a join that disagrees is encoded whole.  Null and empty
    texts give no ids and an empty text; repeated rows are encoded each.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(word_table(path))
        token = encoder.table.token.__getitem__
        for batch in slices(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                 pa.array([b" ".join(map(token, x.tolist())) for x in ids], pa.binary())], ["doc_id", "ids", "decoded"])

    return texts(docs, id_col, text_col).mapInArrow(run, SCHEMA)
