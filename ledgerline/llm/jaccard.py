"""Documents linked by the Jaccard similarity of their word n-grams, from blocked sparse matrix products."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, stored, texts
from ledgerline.operators.components import components

#: Bands and the minimum hashes in each. Two documents at similarity 0.85 share
#: no band with a chance of (1 - 0.85**5)**30, about 2 in 100 million.
BANDS, ROWS = 30, 5
#: Sets of up to this many n-grams are hashed afresh for every minimum; larger ones are sampled at fixed points.
SMALL = 512
#: Rows in a tile of the matrix product.
TILE = 2000
#: Distinct words whose hashes a worker keeps.
MOST_WORDS = 3_000_000

_random = np.random.default_rng(20)
_TIMES = _random.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(0, 2**63, BANDS * ROWS, np.uint64)
_POINTS = _random.integers(0, 2**64, BANDS * ROWS, np.uint64)
_MIX = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """The 64-bit hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


def gram_sets(docs: list[bytes], n: int, hashes: WordHashes) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams (fewer words: one gram of them all)."""
    if len(hashes) > MOST_WORDS:
        hashes.clear()
    words = [d.lower().split() for d in docs]
    stops = np.cumsum([len(w) for w in words])
    h = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.uint64, int(stops[-1]) if len(stops) else 0)
    grams = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for i in range(n):
        grams += h[i:len(h) - n + 1 + i] * _MIX[i]
    grams, out, start = mixed(grams), [], 0
    for stop in stops.tolist():
        if stop - start >= n:
            out.append(np.unique(grams[start:stop - n + 1]))
        elif stop > start:
            out.append(mixed((h[start:stop] * _MIX[:stop - start]).sum(keepdims=True) + np.uint64(stop - start)))
        else:
            out.append(np.empty(0, np.uint64))
        start = stop
    return out


def band_keys(grams: np.ndarray, least: float) -> np.ndarray:
    """Keys that documents with similar sets share: each band hashes the minima of its hash functions.

    Sets around the size limit get the keys of both kinds, so that sets of
    sizes within ``least`` of each other always have one kind in common.
    """
    if not len(grams):
        return np.empty(0, np.int64)
    found = []
    if len(grams) <= SMALL / least + 1:
        found.append((grams[:, None] * _TIMES + _PLUS).min(axis=0))
    if len(grams) > SMALL:
        found.append(~grams[np.searchsorted(grams, _POINTS) % len(grams)])
    low = np.concatenate(found).reshape(-1, ROWS)
    band = np.arange(len(low), dtype=np.uint64) % np.uint64(BANDS)
    return mixed((low * _MIX[:ROWS]).sum(axis=1) + band).view(np.int64)


def overlaps(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two sets (in ascending order of size) are alike: ``100 * common >= percent * union``.

    The product of the incidence matrix with its transpose is summed up over
    blocks of n-grams; rows meet only rows whose size lets them reach the bound.
    """
    size = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (4 << 20) // len(sets))
    reach = np.searchsorted(size, size * 100 // percent, side="right")
    for start in range(0, int(shared.sum()), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[row[lo:hi], column[lo:hi] - start] = 1
        for top in range(0, len(sets), 256):
            end = reach[min(top + 256, len(sets)) - 1]
            common[top:top + 256, top:end] += block[top:top + 256] @ block[top:end].T
    union = size[:, None] + size[None, :] - common
    alike = np.triu(100 * common >= percent * union, 1)
    return alike | alike.T


def local_components(alike: np.ndarray) -> np.ndarray:
    """The first row that links lead to from each row."""
    root = np.full(len(alike), -1)
    for i in range(len(alike)):
        if root[i] < 0:
            front = np.array([i])
            while len(front):
                root[front] = i
                front = np.flatnonzero(alike[front].any(axis=0) & (root < 0))
    return root


def link(docs: DataFrame, n: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest identifier reachable by links) and ``n_links``.  Letters A-Z count
    as lower case, words are runs without ASCII white space; texts of fewer
    than ``n`` words have one n-gram, null and blank texts none and no links.
    Documents with equal sets are compared as one.  Hashed bands put similar
    sets into one block; the products within a block are exact, and blocks of
    more than ``TILE`` sets are cut into pairs of tiles.  Repeated rows each
    get a row.
    """
    rows = texts(docs, id_col, text_col)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = gram_sets(batch.column("text").to_pylist(), n, hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([band_keys(s, percent / 100) for s in sets], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "same", "keys"])

    sketches = stored(rows.mapInArrow(sketch, "doc_id long, n_shingles long, same binary, keys array<long>"), "gram-sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("members")), "gram-classes")
    keyed = sketches.join(classes.select("node", "same"), (sketches.doc_id == F.col("node")) & (sketches.same == classes.same)).select(
        "node", F.explode("keys").alias("key")).distinct()
    first = keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    blocks = components(keyed.join(first, "key").where("node != first").select("node", "first"))
    tiles = blocks.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = blocks.join(tiles, "component").join(classes, "node").select("node", "component", "tiles", "members")

    def regram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sets = gram_sets(batch.column("text").to_pylist(), n, hashes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())], [*batch.schema.names[1:], "grams"])

    wanted = rows.join(placed, rows.doc_id == placed.node).select("text", "node", "component", "tiles", "members").dropDuplicates(["node"])
    sets = wanted.mapInArrow(regram, "node long, component long, tiles int, members long, grams binary")
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "node", "members", "grams", "own", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def multiply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.iloc[np.argsort(pdf["grams"].str.len(), kind="stable")]
        alike = overlaps([np.frombuffer(g, np.uint64) for g in pdf["grams"]], percent)
        if pdf["i"].iat[0] != pdf["j"].iat[0]:  # links inside a tile are found where it meets itself
            own = pdf["own"].to_numpy()
            alike &= own[:, None] != own[None, :]
        node = pdf["node"].to_numpy()
        return pd.DataFrame({"node": node, "root": node[local_components(alike)], "links": alike @ pdf["members"].to_numpy()})

    found = stored(pairs.groupBy("component", "i", "j").applyInPandas(multiply, "node long, root long, links long"), "gram-links")
    degree = found.groupBy("node").agg(F.sum("links").alias("links"))
    reach = components(found.select("node", "root"))
    result = classes.join(degree, "node", "left").join(reach, "node", "left").select(
        F.col("same"), F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("links"))
    return sketches.drop("keys").join(result, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
