from __future__ import annotations

import os
import random

import numpy as np
import pytest

from motorlake.llm.quality_model import AttentionModel, encode_passages, score_quality


def test_gradients_match_differences():
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["ab", "C!", "é1", "zz"]) for _ in range(rng.randint(0, 200))).encode() for _ in range(9)]
    passages, starts = encode_passages(texts)
    labels, model = np.array([0, 1] * 4 + [1], np.float32), AttentionModel.start()
    model.weights = {k: x.astype(np.float64) for k, x in model.weights.items()}

    def loss():
        p = model.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(model.forward(passages, starts), labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, change = model.weights[name][at], 1e-5
        model.weights[name][at] = value + change
        above = loss()
        model.weights[name][at] = value - change
        assert (above - loss()) / (2 * change) == pytest.approx(gradient[at], rel=1e-3)
        model.weights[name][at] = value


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs.join(labels.select("doc_id"), "doc_id", "left_semi"), labels)
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert len(rows) > 500
    assert sum(r.predicted for r in good) >= 0.98 * len(good)
    assert sum(r.predicted for r in bad) <= 0.1 * len(bad)


def test_odd_rows(spark):
    rows = [(1, "good words here", 0.0), (2, None, 0.0), (3, "", 0.0), (None, "x", 0.0), (1, "good words here", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0), (3, 0)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
