import numpy as np
import pytest

from ledgerline.llm import jobs, quality


def test_gradients_equal_differences():
    r = np.random.default_rng(0)
    model, x, count, y = quality.GatedAttention(5, 3), r.normal(size=(9, 5)), np.array([1, 5, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        p, _ = model.forward(x, count)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, grad in zip(model.NAMES, model.gradients(x, count, y)):
        value = getattr(model, name)
        for at in np.ndindex(value.shape):
            kept = value[at]
            value[at] = kept + 1e-5
            high = loss()
            value[at] = kept - 1e-5
            assert grad[at] == pytest.approx((high - loss()) / 2e-5, abs=1e-6)
            value[at] = kept


def test_held_out_accuracy(spark, root):
    scored = {r.doc_id: r for r in jobs.score_quality(spark, f"{root}/sf0.1").collect()}
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet").collect()
    held = [(scored[r.doc_id].score, r.quality) for r in labels if scored[r.doc_id].held_out]
    good, bad = (np.array([s for s, q in held if q == k]) for k in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert (good >= 0.3).mean() > 0.97


def test_odd_rows_get_scores(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)] + [(3, None), (99, 1)], "doc_id long, quality int")
    got = quality.score(odd_docs, quality.train(odd_docs, labels)).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert quality.score(odd_docs.limit(0), quality.train(odd_docs, labels.limit(0))).count() == 0
