"""Packing of token sequences into training windows by best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.common import slices, texts
from ledgerline.llm.wordbpe import tokenizer_path, word_table

WINDOW = 4096
END_ID = 2

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open windows by the room they have left: a segment tree over capacities 0..size."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.some = [False] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.some[node] = bool(self.at[room])
        while node > 1:
            node >>= 1
            self.some[node] = self.some[2 * node] or self.some[2 * node + 1]

    def add(self, room: int, window: int) -> None:
        self.at[room].append(window)
        self._mark(room)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room that still holds ``length``: its room and number."""
        node = length + self.leaves
        if not self.some[node]:
            while node > 1 and (node & 1 or not self.some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.at[room].pop()
        self._mark(room)
        return room, window


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of at most ``size`` in descending order: each one's window and offset there."""
    tree, windows = OpenWindows(size), 0
    window, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, n in enumerate(lengths.tolist()):
        found = tree.tightest(n)
        if found is None:
            found, windows = (size, windows), windows + 1
        room, window[i] = found
        offset[i] = size - room
        if room > n:
            tree.add(room - n, window[i])
    return window, offset


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
         window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack every document's ids and an end id into sequences of at most ``window`` tokens.

    Documents longer than a window are first cut into full windows and a rest.
    Each task packs the documents of its partition: only the lengths are kept,
    so memory stays small, and each task leaves at most a few windows open.
    Null and empty texts consist of the end id alone; repeated rows are packed
    each; an empty table gives no rows.  One row per piece: ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = word_table(path), []
        for batch in slices(batches):
            rows, n_words = table.rows(batch.column("text").to_pylist())
            ids = table.ids(rows)
            stops = np.concatenate([[0], np.cumsum(table.count[rows])])[np.cumsum(n_words)]
            at = 0
            for doc, stop in zip(batch.column("doc_id").to_pylist(), stops.tolist()):
                own = np.append(ids[at:stop], np.uint32(end_id)).astype("<u4")
                at = stop
                found += [(doc, s, min(window, len(own) - s), zlib.crc32(own[s:s + window].tobytes()), len(own))
                          for s in range(0, len(own), window)]
        if not found:
            return
        found.sort(key=lambda x: (-x[2], x[0] is None, x[0] or 0, x[1]))
        doc, start, length, crc, total = zip(*found)
        place, offset = best_fit_decreasing(np.array(length), window)
        base = TaskContext.get().partitionId() << 40
        out = pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (doc, start, length, crc, total, place + base, offset)],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        for s in range(0, out.num_rows, 50_000):
            yield out.slice(s, 50_000)

    return texts(docs, id_col, text_col).mapInArrow(run, SCHEMA)
