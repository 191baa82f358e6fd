import hashlib

import numpy as np
import pytest

from ledgerline.llm import centroids


def brute_force(rows, clusters, rounds, size):
    """All distances in every round."""
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    x = np.array([v for _, v in kept], np.int64)
    first = sorted(range(len(kept)), key=lambda j: (hashlib.sha256(f"1:{kept[j][0]}".encode()).hexdigest(), x[j].tobytes()))
    c = x[first[:clusters]]
    for left in range(rounds, -1, -1):
        distance = ((x[:, None] - c[None]) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if left:
            c = np.array([x[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c[k] for k in range(len(c))])
    own = distance[np.arange(len(x)), near]
    return sorted((i, k, d, int(own[near == k].sum()), int(own.sum()), ",".join(map(str, c[k])))
                  for (i, _), k, d in zip(kept, near.tolist(), own.tolist()))


@pytest.mark.parametrize("size", [1, 5, 8])
def test_equals_brute_force(spark, size):
    """Ties, repeated rows, unusable vectors and one that is far away."""
    r = np.random.default_rng(size)
    rows = [(i, r.normal(i % 3, 0.3, size).round(1).tolist()) for i in range(300)]
    rows += [(7, rows[7][1]), (400, None), (401, [1.0] * (size + 1)), (402, [float("nan")] * size), (403, [None] * size),
             (404, [float("-inf")] * size), (405, [1000.0] * size), *[(500 + i, [0.5] * size) for i in range(100)]]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    assert sorted(map(tuple, centroids.cluster(table, 6, 3, size).collect())) == brute_force(
        [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows], 6, 3, size)


def test_few_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [-0.5, 1.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in centroids.cluster(table, size=2).collect()} == {(1, 0), (2, 0)}
    assert centroids.cluster(table.limit(0), size=2).collect() == []


def test_bounds_hold():
    r = np.random.default_rng(3)
    x = r.integers(-40, 40, (500, 4))
    edges = np.sort(np.concatenate([np.full((4, 1), -40), r.integers(-40, 40, (4, 15)), np.full((4, 1), 40)], axis=1), axis=1)
    cell = np.array([[np.searchsorted(e[1:-1], v, side="right") for e, v in zip(edges, row)] for row in x], np.uint8)
    found = centroids.Intervals(edges, x[:5])
    packed = cell[:, ::2] << 4 | cell[:, 1::2]
    bounds = sum(own[packed[:, i]] for i, own in enumerate(found.table))
    exact = ((x[:, None] - x[None, :5]) ** 2).sum(axis=2)
    assert (bounds[:, :5] <= exact).all() and (exact <= bounds[:, 5:]).all()
    assert (found.nearest(packed, x) == exact.argmin(axis=1)).all()
