"""Mixing, packing, sharding and language identification, and the pipeline over all of them."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landreg.llm import language, mixture, packing, queries, sharding
from landreg.tables import load

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string, score string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "x", "y", "z") for i, t, lang, s in rows], SCHEMA)


def made_up_documents():
    draw = random.Random(2)
    rows = [(i, " ".join(["word"] * int(draw.lognormvariate(4, 1))), "en", draw.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(1500)]
    return rows + [(2000, None, None, "a"), (2001, "", "en", "empty"), (2002, "x" * 50_000, "en", "b"), (3, "again", "en", "a"), (3, "again", "en", "a")]


def targets(sizes):
    """Share by weight; sources above three times their size give up the excess until none is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    fixed = {}
    while True:
        left = [s for s in names if s not in fixed]
        rest = sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s: 3.0 * sizes[s] for s in left if share[s] > 3 * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("group", [mixture.GROUP_ROWS, 50])
def test_mixture_meets_targets(spark, monkeypatch, group):
    monkeypatch.setattr(mixture, "GROUP_ROWS", group)
    rows = made_up_documents()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    got = mixture.with_copies(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, t, _, _ in rows)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets(sizes)[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, target in targets(sizes).items():
        assert taken[source] == pytest.approx(target, rel=0.03)
    mixed = mixture.mix(frame(spark, rows))
    assert mixed.columns == frame(spark, rows).columns and mixed.count() == sum(r.copies for r in got)
    assert {r.size for r in mixed.select("size").distinct().collect()} == {"x"}
    assert mixture.mix(frame(spark, rows).limit(0)).count() == 0


def test_copies_equal_a_running_sum(spark):
    rows = [(i, "w " * (1 + i // 3), "en", f"s{i % 3}") for i in range(900)]
    got = mixture.with_copies(frame(spark, rows), seed=5)
    by_source = {}
    for r in got.withColumns({"offset": mixture.offset_of(F.col("source"), 5), "later": mixture.shortening()}).collect():
        by_source.setdefault(r.source, []).append(r)
    for docs in by_source.values():
        rate, crossed = docs[0].target / docs[0].source_size, 0
        for place, r in enumerate(sorted(docs, key=lambda r: (r.later, -r.size if r.later else r.size)), 1):
            assert r.copies == math.floor(place * rate + r.offset) - crossed
            crossed += r.copies


def test_many_tiny_sources_meet_their_targets_together(spark):
    rows = [(i, "w " * 10, "en", f"host{i:04}") for i in range(3000)]
    taken = mixture.with_copies(frame(spark, rows)).groupBy(F.col("target").cast("int")).agg(F.sum(F.col("copies") * 10), F.sum("target")).collect()
    assert len(taken) == 3 and all(words == pytest.approx(target, rel=0.1) for _, words, target in taken)


def test_packing_keeps_every_character(spark):
    rows = made_up_documents() + [(5000, "é😀\n" * 9000, "en", "a")]
    got = packing.pack(frame(spark, rows), (256, 1024, 4096)).collect()
    texts = Counter()
    parts = {}
    for r in got:
        assert r.used == sum(len(t) + 1 for t in r.texts) <= r.capacity
        assert r.capacity == min(c for c in (256, 1024, 4096) if c >= r.used)
        for doc_id, part, start, text in zip(r.doc_ids, r.parts, r.starts, r.texts):
            parts.setdefault((doc_id, part), []).append((start, text))
    assert len({r.sequence_id for r in got}) == len(got)
    for i, text, _, _ in {(i, t or "", None, None) for i, t, _, _ in rows if i != 3}:
        whole = [parts[i, p][0] for p in range(-(-len(text) // 4095) or 1)]
        assert "".join(t for _, t in whole) == text and [s for s, _ in whole] == [4095 * p for p in range(len(whole))]
    assert sorted(t for _, t in parts[3, 0]) == sorted(t for i, t, _, _ in rows if i == 3)
    assert sum(r.used for r in got) > 0.97 * sum(r.capacity for r in got)
    assert packing.pack(frame(spark, rows).limit(0)).count() == 0


def test_best_fit_opens_the_least_costly_length():
    sequence, final = packing.best_fit(np.array([100, 100, 100]), (128, 512), lambda n: {128: 1.0, 512: 10.0}[n])
    assert sorted(sequence) == [0, 1, 2] and list(final) == [128, 128, 128]
    sequence, final = packing.best_fit(np.array([100, 100, 100]), (128, 512), lambda n: {128: 1.0, 512: 2.0}[n])
    assert list(sequence) == [0, 0, 0] and list(final) == [512]


def test_shards_follow_weights_and_move_only_where_weights_change(spark):
    ids = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"), F.lit(1).alias("slot"))
    tree = sharding.even_tree(8)
    tree["region0"]["rack0"][0] = 3.0
    heavier = {r: {k: dict(v) for k, v in racks.items()} for r, racks in tree.items()}
    heavier["region1"]["rack3"][6] = 2.0
    key = F.col("doc_id")
    placed = sharding.shard_documents(ids, tree).select(
        "*", sharding.shard_of(key, sharding.with_shard(tree, 8)).alias("grown"), sharding.shard_of(key, heavier).alias("heavier")
    )
    rows = placed.collect()
    counts = Counter(r.shard for r in rows)
    assert all(n == pytest.approx(40_000 * (3 if s == 0 else 1) / 10, rel=0.08) for s, n in counts.items())
    assert {r.grown for r in rows if r.grown != r.shard} == {8}
    assert not [r for r in rows if r.heavier != r.shard and r.heavier < 4]
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert sharding.shard_documents(ids.limit(0), tree).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = queries.document_languages(spark, root).where("held_out").join(load(spark, root, "documents").where("lang is not null"), "doc_id")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert n > 200 and right >= 0.97 * n


def test_language_of_odd_texts(spark):
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, "12 $% 34", "en", "a"), (4, "the house", "en", "a"), (5, "das Haus", "de", "a"), (6, "é" * 70_000, None, "a")]
    docs = frame(spark, rows)
    got = {r.doc_id: r for r in language.predict(docs, language.fit(docs)).collect()}
    assert {i: got[i].lang_pred for i in (1, 2, 3)} == {1: "und", 2: "und", 3: "und"}
    assert {got[i].lang_pred for i in (4, 5, 6)} <= {"de", "en"} and all(0 <= r.score <= 1 for r in got.values())
    unlabelled = language.predict(docs, language.fit(docs.where("lang is null")))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    w = {"input": draw.normal(size=(257, 12)), "recur": draw.normal(size=(4, 12)), "bias": draw.normal(size=4), "output": draw.normal(size=(4, 2))}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    symbols, weight = draw.integers(0, 5, (6, 3)), draw.normal(size=(6, 4, 3))
    kept = []
    language._steps(w, symbols, kept)
    grads = language._gradients(w, symbols, kept, weight)
    for name, place in (("input", (2, 1)), ("input", (3, 9)), ("recur", (1, 2)), ("recur", (2, 10)), ("bias", (3,))):
        sums = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][place] += step
            sums.append((language._steps(moved, symbols) * weight).sum())
        assert grads[name][place] == pytest.approx((sums[0] - sums[1]) / 2e-2, rel=0.02, abs=0.01)


def test_callers_columns_are_kept(spark):
    names = "letters found row group start place rate before _found _letters _group _start _source _place _copy copies part parts whole_row".split()
    docs = frame(spark, [(i, "the house " * i, "en", "a") for i in range(1, 9)]).select("doc_id", "text", "source", "lang", *(F.lit(c).alias(c) for c in names))
    results = [
        language.predict(docs, language.fit(docs)),
        sharding.shard_documents(docs, sharding.even_tree(2)),
        mixture.with_copies(docs.drop("copies")),
        mixture.mix(docs),
        corpus_pipeline.known_language(spark, docs, ""),
    ]
    for result in results:
        rows = result.collect()
        assert rows and all(r[c] == c for r in rows for c in names if c != "copies" or result.columns == docs.columns)


def test_documents_without_any_label_are_kept(spark):
    docs = frame(spark, [(1, "the house", None, "a"), (2, "12 34", None, "a"), (3, None, None, "a")])
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_sampling_ranks_no_language_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(language, "PER_LANGUAGE", 20)
    taught = {}
    monkeypatch.setattr(language, "train", lambda symbols, labels, names, seed: taught.update(rows=len(symbols), names=names))
    language.fit(frame(spark, [(i, f"text number {i}", "en", "a") for i in range(500)]))
    assert taught == {"rows": 20, "names": ("en",)}


def test_network_equals_a_plain_forward_pass():
    draw = np.random.default_rng(6)
    n, texts = 3, [b"abc", b"", b"a longer text " * 9]
    sides = tuple({"input": draw.normal(size=(257, 3 * n)), "recur": draw.normal(size=(n, 3 * n)), "bias": draw.normal(size=n), "output": draw.normal(size=(n, 2))} for _ in "ab")
    model = language.LanguageModel(("a", "b"), tuple({k: v.astype(np.float32) for k, v in w.items()} for w in sides), np.array([0.1, -0.2], np.float32))

    def walk(w, symbols):
        hidden = np.zeros(n)
        for s in symbols:
            x, h = w["input"][s], hidden @ w["recur"]
            reset, update = (1 / (1 + np.exp(-(x[i * n : i * n + n] + h[i * n : i * n + n]))) for i in (0, 1))
            hidden = update * hidden + (1 - update) * np.tanh(x[2 * n :] + reset * (h[2 * n :] + w["bias"]))
            yield hidden

    for text, got in zip(texts, language.document_probabilities(model, texts)):
        expected = np.zeros(2)
        for start in range(0, len(text), language.WINDOW):
            seen = list(text[start : start + language.WINDOW])
            padded = seen + [256] * (language.WINDOW - len(seen))
            back = list(walk(sides[1], padded[::-1]))[::-1]
            for ahead, behind, _ in zip(walk(sides[0], padded), back, seen):
                scores = np.exp(ahead @ sides[0]["output"] + behind @ sides[1]["output"] + [0.1, -0.2])
                expected += scores / scores.sum() / len(text)
        assert got == pytest.approx(expected, abs=1e-4)


def test_pipeline(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    docs = load(spark, root, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns, name
        assert stage(spark, docs.limit(0), root).count() == 0
    sequences = corpus_pipeline.run(spark, root)
    assert sequences.count() > 0 and sequences.where("used > capacity").count() == 0
