"""Exact clustering of vectors around centroids, with distances bounded from compressed vectors (a VA-file)."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Cells per component: four bits each, two components in a byte.
CELLS = 16
#: Largest size of a whole-number component; larger ones count as this, so that distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors whose bounds are worked out at a time.
BLOCK = 1024


def whole_numbers(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (32-bit integers as bytes) of the vectors with ``size`` finite components.

    A component x becomes floor(``scale`` * x), cut to +-2**26.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    own = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") == size) & F.forall("vector", finite))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.floor(scale * batch.column("vector").flatten().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), as_bytes(
                np.clip(values, -LARGEST, LARGEST).astype(np.int32).reshape(-1, size))], ["vec_id", "vector"])

    return own.mapInArrow(run, "vec_id long, vector binary")


def as_bytes(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    stops = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(stops), pa.py_buffer(np.ascontiguousarray(rows))])


def as_rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The opposite of :func:`as_bytes`, without a copy."""
    start = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    return np.frombuffer(column.buffers()[2], np.uint8)[start:start + len(column) * width * np.dtype(kind).itemsize].view(kind).reshape(-1, width)


def cell_edges(rows: DataFrame, size: int) -> np.ndarray:
    """For each component the first value of every cell, and one past the last value of all.

    Cells hold about equally many values if these are normally distributed; any others are
    only less tightly bounded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_rows(batch.column("vector"), np.int32, size).astype(np.int64)
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
                    np.arange(size), np.full(size, len(x)), x.sum(0).astype(float), (x.astype(float) ** 2).sum(0), x.min(0), x.max(0))],
                    ["component", "n", "total", "squares", "least", "most"])

    found = rows.select("vector").mapInArrow(run, "component long, n long, total double, squares double, least long, most long").groupBy(
        "component").agg(*(F.sum(c) for c in ("n", "total", "squares")), F.min("least"), F.max("most")).orderBy("component").collect()
    _, n, total, squares, least, most = np.array(found, float).reshape(-1, 6).T
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean * mean, 0))
    z = np.array([NormalDist().inv_cdf(i / CELLS) for i in range(1, CELLS)])
    inner = np.clip(np.ceil(mean[:, None] + spread[:, None] * z), least[:, None], most[:, None] + 1)
    return np.column_stack([least, inner, most + 1]).astype(np.int64)


def with_cells(rows: DataFrame, edges: np.ndarray) -> DataFrame:
    """Add ``cells``: the compressed vector, half a byte for each component."""
    size = len(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_rows(batch.column("vector"), np.int32, size)
            cell = np.zeros((len(x), size + size % 2), np.uint8)
            for i, own in enumerate(edges):
                cell[:, i] = np.searchsorted(own[1:-1], x[:, i], side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, as_bytes(cell[:, ::2] << 4 | cell[:, 1::2])], ["vec_id", "vector", "cells"])

    return rows.mapInArrow(run, "vec_id long, vector binary, cells binary")


class Intervals:
    """Bounds on the squared distance between compressed vectors and centroids, from lookup tables."""

    def __init__(self, edges: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        low, high = edges[:, :-1, None], edges[:, 1:, None] - 1
        c = centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - c, c - high), 0) ** 2
        most = np.maximum(abs(low - c), abs(high - c)) ** 2
        table = np.concatenate([least, most], axis=2)
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        #: By pair of components and byte: what the pair adds to each centroid's lower and upper bound.
        self.table = (table[::2, :, None] + table[1::2, None, :]).reshape(len(table) // 2, CELLS * CELLS, -1)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Each vector's nearest centroid; of equally near ones the smallest number.

        Only vectors for which several intervals overlap are looked up in
        ``vectors``, and only compared with the centroids of these intervals.
        """
        out, k = np.empty(len(cells), np.int64), len(self.centroids)
        for at in range(0, len(cells), BLOCK):
            part = cells[at:at + BLOCK]
            bounds = np.zeros((len(part), 2 * k), np.int64)
            for pair, own in enumerate(self.table):
                bounds += own[part[:, pair]]
            possible = bounds[:, :k] <= bounds[:, k:].min(axis=1)[:, None]
            best = possible.argmax(axis=1)
            unsure = np.flatnonzero(possible.sum(axis=1) > 1)
            row, centroid = np.nonzero(possible[unsure])
            exact = np.full((len(unsure), k), np.iinfo(np.int64).max)
            exact[row, centroid] = ((vectors[at + unsure[row]] - self.centroids[centroid]) ** 2).sum(axis=1)
            best[unsure] = exact.argmin(axis=1)
            out[at:at + BLOCK] = best
        return out


def _new_centroids(rows: DataFrame, intervals: Intervals) -> np.ndarray:
    """The componentwise floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    k, size = intervals.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = as_rows(batch.column("vector"), np.int32, size)
            near = intervals.nearest(as_rows(batch.column("cells"), np.uint8, -(-size // 2)), x)
            n += np.bincount(near, minlength=k)
            for c in np.unique(near):
                total[c] += x[near == c].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
            np.repeat(np.arange(k), size), np.tile(np.arange(size), k), np.repeat(n, size), total.ravel())], ["cluster", "component", "n", "total"])

    sums = rows.select("vector", "cells").mapInArrow(run, "cluster long, component long, n long, total long").groupBy(
        "cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").collect()
    out = intervals.centroids.copy()
    for r in sums:
        out[r.cluster, r.component] = r.total // r.n
    return out


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance`` to its centroid, with the sums of these distances.

    Vectors count as whole numbers, floor(``scale`` * x) for each component x.
    The first centroids are the ``clusters`` vectors whose identifiers have the
    smallest hashes; each round assigns all vectors to their nearest centroid
    and moves the centroids to the floored means.  Beside each vector stands
    its compressed form, which settles most assignments by itself.  The means
    and distances are exact and need every vector, so both forms are stored in the same rows.

    Vectors that are null, of another length or with null or non-finite
    components are left out; repeated rows count each; with fewer vectors than
    ``clusters`` there are fewer clusters; an empty table gives no rows.
    Columns: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``,
    ``inertia``, ``centroid`` (its components joined by commas).
    """
    rows = stored(whole_numbers(vectors, size, scale, id_col, vector_col), "whole-vectors")
    start = rows.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters).collect()
    if start:
        edges = cell_edges(rows, size)
        rows = stored(with_cells(rows, edges), "compressed-vectors")
        centroids = np.array([np.frombuffer(r.vector, np.int32) for r in start], np.int64)
        for _ in range(rounds):
            centroids = _new_centroids(rows, Intervals(edges, centroids))
    else:
        edges, centroids = np.zeros((size, CELLS + 1), np.int64), np.zeros((1, size), np.int64)
        rows = rows.withColumn("cells", F.lit(b""))
    intervals = Intervals(edges, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_rows(batch.column("vector"), np.int32, size)
            near = intervals.nearest(as_rows(batch.column("cells"), np.uint8, -(-size // 2)), x)
            distance = ((x - centroids[near]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(near.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    done = stored(rows.mapInArrow(run, "vec_id long, cluster int, distance long"), "clustered-vectors")
    names = done.sparkSession.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, centroid string")
    sums = done.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = done.agg(F.sum("distance"))
    return done.join(F.broadcast(sums.join(names, "cluster").withColumn("inertia", total.scalar())), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
