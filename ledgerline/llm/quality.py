"""Document quality from attention over passages (multiple-instance learning)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, texts

#: Words in a passage.
PASSAGE = 64
#: Labelled documents that the classifier is trained on at most, picked by a hash of their identifier.
SAMPLE = 20_000
#: Character classes whose share in each word describes it.
CLASSES = [re.compile(p) for p in (rb"[A-Z]", rb"[a-z]", rb"[0-9]", rb"[\x80-\xff]", rb"[.,;:?]", rb"!", rb"[#*$%&]", rb"[|<>{}\[\]\\/=_~^+]", rb"[@()'\"-]")]
#: Words that a worker keeps before it starts afresh, about 80 MB.
MOST_WORDS = 500_000


class WordTraits(dict):
    """Maps a word to a row of ``table``: its length and its character classes."""

    def __init__(self):
        self.table = np.zeros((1 << 12, len(CLASSES) + 3), np.float32)

    def __missing__(self, word: bytes) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        n = len(word)
        self.table[row] = [min(n, 40) / 10, n > 15, n < 3, *(len(c.findall(word)) / n for c in CLASSES)]
        self[word] = row
        return row


def passages(docs: list[bytes], traits: WordTraits) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage, and each document's number of passages (one at least)."""
    if len(traits) > MOST_WORDS:
        traits.clear()
    words = [d.split() for d in docs]
    n = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.fromiter(map(traits.__getitem__, chain.from_iterable(words)), np.int64, int(n.sum()))
    count = np.maximum(1, -(-n // PASSAGE))
    owner = np.repeat(np.arange(len(docs)), n)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
    passage = (np.cumsum(count) - count)[owner] + inside // PASSAGE
    total = int(count.sum())
    size = np.bincount(passage, minlength=total)
    out = np.zeros((total, traits.table.shape[1] + 4), np.float32)
    full = np.flatnonzero(size)
    if len(rows):
        out[full, :-4] = np.add.reduceat(traits.table[rows], (np.cumsum(size) - size)[full]) / size[full, None]
        again = np.zeros(len(rows))
        again[1:] = (rows[1:] == rows[:-1]) & (passage[1:] == passage[:-1])
        out[:, -4] = np.bincount(passage, again, total) / np.maximum(size, 1)
        kinds = np.unique(passage * (len(traits) + 1) + rows) // (len(traits) + 1)
        out[:, -3] = np.bincount(kinds, minlength=total) / np.maximum(size, 1)
    out[:, -2] = size / PASSAGE
    out[:, -1] = np.repeat(n < 10, count)
    return out, count


class GatedAttention:
    """Scores a bag of passages: encode each, weigh them by gated attention, classify their weighted mean."""

    NAMES = ("W", "b", "V", "U", "w", "c", "d")

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 7, kind: type = np.float64):
        r = np.random.default_rng(seed)
        normal = lambda *shape: r.normal(0, shape[0] ** -0.5, shape).astype(kind)
        zeros = lambda n: np.zeros(n, kind)
        self.mean, self.scale = zeros(inputs), zeros(inputs) + 1
        self.W, self.b, self.V, self.U = normal(inputs, hidden), zeros(hidden), normal(hidden, hidden), normal(hidden, hidden)
        self.w, self.c, self.d = normal(hidden), normal(hidden), zeros(1)

    def forward(self, x: np.ndarray, count: np.ndarray) -> tuple:
        """The chance of label 1 for each document, and what training needs besides."""
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        start = np.cumsum(count) - count
        h = np.tanh(x @ self.W + self.b)
        t, g = np.tanh(h @ self.V), 1 / (1 + np.exp(-(h @ self.U)))
        s = (t * g) @ self.w
        e = np.exp(s - np.repeat(np.maximum.reduceat(s, start), count))
        a = e / np.repeat(np.add.reduceat(e, start), count)
        z = np.add.reduceat(a[:, None] * h, start)
        return 1 / (1 + np.exp(-(z @ self.c + self.d))), (x, start, h, t, g, a, z)

    def gradients(self, x: np.ndarray, count: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, in the order of ``NAMES``."""
        p, (x, start, h, t, g, a, z) = self.forward(x, count)
        miss = ((p - y) / len(y)).astype(self.W.dtype)
        dz = np.repeat(miss[:, None] * self.c, count, axis=0)
        da = (h * dz).sum(axis=1)
        ds = a * (da - np.repeat(np.add.reduceat(a * da, start), count))
        dt, dg = np.outer(ds, self.w) * g * (1 - t * t), np.outer(ds, self.w) * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ self.V.T + dg @ self.U.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ dg, (t * g).T @ ds, z.T @ miss, miss.sum(keepdims=True)]

    def fit(self, x: np.ndarray, count: np.ndarray, y: np.ndarray, steps: int = 3000, batch: int = 256, rate: float = 0.01) -> GatedAttention:
        """Adam on random batches of documents."""
        self.mean, self.scale = (v.astype(self.W.dtype) for v in (x.mean(axis=0, dtype=float), x.std(axis=0, dtype=float) + 1e-3))
        start, r = np.cumsum(count) - count, np.random.default_rng(1)
        m, v = ([np.zeros_like(getattr(self, k)) for k in self.NAMES] for _ in range(2))
        for step in range(1, steps + 1):
            pick = r.integers(0, len(y), min(batch, len(y)))
            n = count[pick]
            rows = np.repeat(start[pick] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            for i, (k, grad) in enumerate(zip(self.NAMES, self.gradients(x[rows], n, y[pick]))):
                value = getattr(self, k)
                grad = grad + 1e-4 * value
                m[i], v[i] = 0.9 * m[i] + 0.1 * grad, 0.999 * v[i] + 0.001 * grad * grad
                pace = rate * (1 - step / steps) / (1 - 0.9**step)
                setattr(self, k, value - pace * m[i] / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8))
        return self


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GatedAttention:
    """Fit the classifier on up to ``sample`` rows of ``labels`` (``doc_id``, ``quality``) and their texts.

    Only the features of the sample's passages come to the driver; the sample's
    labels are few enough to go to every task.  Rows
    without a label or a document are left out; without any, every document
    gets the same score.
    """
    picked = labels.where("quality is not null").select(F.col("doc_id").alias("label_id"), "quality").dropDuplicates(["label_id"]).orderBy(
        F.xxhash64("label_id"), "label_id").limit(sample)
    rows = texts(docs).join(F.broadcast(picked), F.col("doc_id") == F.col("label_id")).select("doc_id", "text", F.col("quality").cast("double").alias("quality"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits()
        for batch in slices(batches):
            x, count = passages(batch.column("text").to_pylist(), traits)
            parts = [p.tobytes() for p in np.split(x, np.cumsum(count)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(parts, pa.binary())], ["doc_id", "quality", "x"])

    found = sorted(rows.mapInArrow(describe, "doc_id long, quality double, x binary").collect())
    model = GatedAttention(len(CLASSES) + 7, kind=np.float32)
    if not found:
        return model
    parts = [np.frombuffer(r.x, np.float32).reshape(-1, len(CLASSES) + 7) for r in found]
    return model.fit(np.concatenate(parts), np.array([len(p) for p in parts]), np.array([r.quality for r in found]))


def score(docs: DataFrame, model: GatedAttention, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``score`` from 0 to 1 (higher: likelier good), from all passages of its text.

    Null and empty texts are one empty passage; repeated rows are scored each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits()
        for batch in slices(batches):
            chance, _ = model.forward(*passages(batch.column("text").to_pylist(), traits))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance.astype(float), pa.float64())], ["doc_id", "score"])

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: GatedAttention, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more; nothing is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits()
        for batch in slices(batches, text_col):
            own = pc.fill_null(batch.column(text_col), "").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(model.forward(*passages(own, traits))[0] >= least))

    return docs.mapInArrow(run, docs.schema)
