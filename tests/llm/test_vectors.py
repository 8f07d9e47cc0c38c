"""Vector operators against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from landreg.llm import near_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def made_up_vectors(n=600, size=16):
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((n, size)).astype("f4")
    for i in range(0, n, 3):
        rows[i] = rows[i // 60 * 60] * draw.uniform(0.5, 2) + draw.standard_normal(size) * 0.12 * (i % 4)
    rows[100] = rows[101] = rows[102]
    odd = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [float("inf")] * size, [None] + [1.0] * (size - 1), [1.0, 2.0]]
    return rows, [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(n + i, v, "x") for i, v in enumerate(odd)]


@pytest.mark.parametrize("block", [near_vectors.BLOCK_ROWS, 20])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(near_vectors, "BUCKET_ROWS", 64)
    monkeypatch.setattr(near_vectors, "MOST_MISSED", 1e-6)
    points, rows = made_up_vectors()
    unit = points.astype("f8") / np.linalg.norm(points.astype("f8"), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(points))
    while (label != (lower := np.where(linked, label, len(label)).min(axis=1))).any():
        label = lower
    want = {(i, int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(points))}
    want |= {(i, 0, i, True) for i in range(len(points), len(rows))}
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == want


def test_nearest_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 250)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    points, rows = made_up_vectors()
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest.nearest(vectors.where("vec_id % 10 = 0"), vectors, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    scores = points.astype("f8") @ points.astype("f8").T
    hits = 0
    for q in range(0, len(points), 10):
        order = [int(i) for i in np.lexsort((np.arange(len(points)), -scores[q])) if i != q][:10]
        assert [r[0] for r in got[q]] == list(range(1, 11)) and q not in [r[1] for r in got[q]]
        np.testing.assert_allclose([r[2] for r in got[q]], scores[q, [r[1] for r in got[q]]])
        hits += len({r[1] for r in got[q]} & set(order))
    assert hits >= 0.9 * 10 * len(range(0, len(points), 10))
    assert max(got) < len(points)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 1.0], "x")], SCHEMA)
    assert [tuple(r) for r in nearest.nearest(vectors.where("vec_id = 1"), vectors).collect()] == [(1, 1, 2, 1.0)]
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    assert near_vectors.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_repeated_ids(spark):
    draw = np.random.default_rng(8)
    points = draw.standard_normal((40, 8)).astype("f4")
    rows = [(i // 2, v.tolist(), "x") for i, v in enumerate(points)]
    rows += rows[:30] + rows[:10]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = nearest.nearest(vectors.where("vec_id < 3"), vectors, 5).orderBy("query_id", "rank").collect()
    scores = points.astype("f8") @ points.astype("f8").T
    for q in range(3):
        best = {i: scores[2 * q : 2 * q + 2, 2 * i : 2 * i + 2].max() for i in range(20) if i != q}
        order = sorted(best, key=lambda i: (-best[i], i))[:5]
        assert [(r.rank, r.vec_id) for r in got if r.query_id == q] == list(enumerate(order, 1))

    # Two unrelated pairs share id 1; each stays with its own partner.
    pairs = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (1, [0.0, -1.0]), (3, [0.1, -1.0]), (3, [0.1, -1.0]), (4, [-1.0, 1.0])]
    linked = near_vectors.near_duplicate_vectors(spark.createDataFrame([(i, v, "x") for i, v in pairs], SCHEMA))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in linked.collect()) == [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 2, 1), (3, 2, 1), (4, 0, 4)]
