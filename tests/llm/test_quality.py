"""The quality model: held-out accuracy, defined scores for odd rows, and the additive model itself."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from linklag.llm import additive_model, text_features
from linklag.llm.quality import score_quality

DOCUMENTS = "doc_id bigint, text string, quality string, score string"


def made_up(n, seed=4):
    """Made-up prose (label 1) and made-up junk of repeated, shouted or marked words (label 0)."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeinrst", k=rng.randint(2, 8)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(20, 200))]
        label = int(i % 3 > 0)
        if not label:
            kind = rng.randrange(3)
            words = [w.upper() + "!!" for w in words] if kind == 0 else [w + "%%%" for w in words] if kind == 1 else words[:3] * 30
        yield i, " ".join(words) + ".", label


def scored(spark, rows, labels, **options):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], DOCUMENTS)
    return score_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"), **options)


def test_held_out_accuracy(spark):
    rows = list(made_up(600))
    # Labels of the held-out rows are turned round, so a model that saw them would fail.
    labels = [(i, 1 - q if i % 4 == 2 else q) for i, _, q in rows]
    found = scored(spark, [r[:2] for r in rows], labels, held_out=F.col("doc_id") % 4 == 2).collect()
    truth = {i: q for i, _, q in rows}
    assert len(found) == 600
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in found if r["doc_id"] % 4 == 2]) > 0.97
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in found)


def test_odd_rows_have_scores(spark):
    rows = [(i, t) for i, t, _ in made_up(60)]
    odd = [(100, None), (101, ""), (None, "a b"), (5, rows[5][1]), (102, "x" * 3_000_000 + " y")]
    labels = [(i, q) for i, _, q in made_up(60)] + [(None, 1), (7, None), (900, 1)]
    found = scored(spark, rows + odd, labels).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in found)
    assert len({r["score"] for r in found if r["doc_id"] == 5}) == 1


def test_without_rows_or_labels(spark):
    assert scored(spark, [], [(1, 1)]).collect() == []
    assert {r["score"] for r in scored(spark, [(1, "a"), (2, None)], []).collect()} == {0.5}


def test_features_do_not_depend_on_neighbours(monkeypatch):
    monkeypatch.setattr(text_features, "PART_BYTES", 64)
    texts = [None, "", "a a a b", "a b a b", "ÉA b! | 1\n", "word " * 100, " ", "b b"]
    together = text_features.feature_rows(pa.array(texts, pa.string()))
    alone = np.concatenate([text_features.feature_rows(pa.array([t], pa.string())) for t in texts])
    assert np.array_equal(together, alone)
    names = list(text_features.FEATURES)
    assert together[2][names.index("repeated")] == 0.5
    assert together[3][names.index("alternating")] == 0.5


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.5)).astype(float)
    model = additive_model.fit(rows[:3000], labels[:3000], rounds=60, interactions=1)
    assert list(model.pairs) == [(0, 2)]
    assert np.mean((model.score(rows[3000:]) > 0.5) == labels[3000:]) > 0.95
    # A score is the sum of looked-up values.
    bins = model.bins(rows[:1])[0]
    total = model.start + sum(t[b] for t, b in zip(model.single, bins)) + model.pairs[0, 2][bins[0], bins[2]]
    assert np.isclose(model.score(rows[:1])[0], 1 / (1 + np.exp(-total)))
