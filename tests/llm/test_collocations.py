"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from landreg.llm import collocations
from landreg.llm.queries import phrase_collocations
from landreg.tables import load


def plain_collocations(rows, per_language, support):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        n, ranked = totals[lang], []
        frequent = {p: a for p, a in found.items() if a >= support}
        for p, a in frequent.items():
            if len(p) > 1:
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), p, l, r))
        inside = {(q[i : i + k], b) for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        ranked = [row for row in sorted(ranked) if (row[3], -row[1]) not in inside]
        yield from ((lang, i, " ".join(p), -a, l, r, n, -s) for i, (s, a, _, p, l, r) in enumerate(ranked[:per_language], 1))


def made_up_rows():
    draw = random.Random(4)
    words = ["the", "The", "of", "house", "HOUSE", "éa", "É", "new", "york", "a\x1cb", "\x00", "x" * 300]
    rows = []
    for _ in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r", "\x0b"]) for _ in range(draw.randint(0, 60)))
        rows.append((draw.choice(["en", "en", "de", None, "und"]), text + " In New York City  we trust" * draw.randint(0, 2)))
    return rows + [("en", None), ("fr", ""), ("fr", "."), ("en", "long text " * 30_000), ("en", "long text " * 30_000)]


@pytest.mark.parametrize("support, bits", [(20, 1 << 20), (7, 64)])
def test_equals_counting_every_phrase(spark, monkeypatch, support, bits):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, n int").repartition(7)
    got = collocations.collocations(docs, 50, support)
    assert sorted(map(tuple, got.collect())) == sorted(plain_collocations(rows, 50, support))
    assert collocations.collocations(docs.limit(0), 50, support).count() == 0


def test_a_task_passes_each_phrase_on_once(spark, monkeypatch):
    """However many blocks of text a task reads. A language without frequent phrases does no harm."""
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    texts = spark.createDataFrame([("en", "long text, long text")] * 40 + [("fr", "")], "lang string, text string").coalesce(1)
    every = np.full(1, 2**64 - 1, np.uint64)
    counts = collocations._summed_in_tasks(spark, texts, every).collect()
    assert sorted(map(tuple, counts), key=str) == [
        ("en", "long text", 2, 80), ("en", "long", 1, 80), ("en", "text", 1, 80), ("en", None, 0, 160), ("fr", None, 0, 0),
    ]


def test_query_over_a_whole_table(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in load(spark, root, "documents").select("lang", "text").collect()]
    assert sorted(map(tuple, phrase_collocations(spark, root).collect())) == sorted(plain_collocations(rows, 2000, 100))
