"""The quality ranking: held-out accuracy, its loss against differences, and odd input."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from landreg.llm import quality_ranking
from landreg.llm.queries import document_quality
from landreg.tables import load


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scored = document_quality(spark, root)
    assert scored.where("score is null or score < 0 or score > 1 or predicted != int(score >= 0.7)").count() == 0
    judged = scored.where("held_out").join(load(spark, root, "labels"), "doc_id")
    right = judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count(F.lit(1))).collect()
    assert all(n > 50 and share > 0.97 for _, share, n in right)


def test_weights_minimise_the_loss():
    draw = np.random.default_rng(3)
    better, worse = draw.normal(0.3, 1, (300, 4)), draw.normal(0, 1, (300, 4))
    weights = quality_ranking.rank(better, worse, penalty=1.0)

    def loss(w):
        return np.log1p(np.exp(-(better - worse) @ w)).sum() + w @ w / 2

    assert all(loss(weights) < loss(weights + step) for step in 0.01 * np.concatenate([np.eye(4), -np.eye(4)]))


def test_odd_documents(spark):
    # Texts and labels made up for the test; ids repeat, and a label can lack a document or a value.
    texts = [(1, "A calm sentence about houses."), (1, "Another calm sentence."), (2, "BUY!! NOW!! $$$"), (3, None), (4, ""), (5, "ab " * 60_000), (None, "x")]
    docs = spark.createDataFrame([(i, t, "x", 0.5) for i, t in texts], "doc_id long, text string, quality string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (9, 0), (3, None), (None, 1), (4, 7)], "doc_id long, quality int")
    got = quality_ranking.score(docs, quality_ranking.fit(docs, labels))
    assert got.columns == ["doc_id", "text", "quality", "score"]
    rows = got.collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert [r.score >= 0.7 for r in rows if r.doc_id in (1, 2)] == [True, True, False]
    unlearned = quality_ranking.fit(docs, labels.where("quality = 1"))
    assert {r.score for r in quality_ranking.score(docs, unlearned).collect()} == {0.7}
    assert quality_ranking.score(docs.limit(0), unlearned).count() == 0


def test_every_labelled_document_counts(spark, monkeypatch):
    # Made-up texts: the sign of a bad one differs, and each sign is in few of the documents.
    monkeypatch.setattr(quality_ranking, "BLOCK", 50)
    texts = [(i, f"A calm sentence {i}." if i % 40 else "word " * 9 + "$*|"[i // 40 % 3] * 9, int(i % 40 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    model = quality_ranking.fit(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert quality_ranking.score(docs, model).where("(score >= 0.7) != (quality = 1)").isEmpty()
    strengths = sorted(float(quality_ranking.features(t) @ model.weights) for _, t, _ in texts)
    assert abs((strengths[29] + strengths[30]) / 2 - model.cut) < 1e-3


def test_place_among_strengths(spark):
    values = [0.5, -3.0, 7.25, 0.5, 0.5, 1e9, -3.0, 2.0]
    strengths = spark.createDataFrame([(v,) for v in values], "strength double")
    assert [quality_ranking._at_place(strengths, k + 1) for k in range(len(values))] == sorted(values)
