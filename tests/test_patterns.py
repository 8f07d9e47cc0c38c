"""Patterns of circumstances against counting every combination."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import pytest

from landreg import queries
from landreg.operators.patterns import PROPERTY
from landreg.operators.upsert import current_rows
from landreg.tables import load


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_equals_counting_all_combinations(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    deals = []
    for r in current_rows(load(spark, root, "deal_rows")).where("note is not null").collect():
        reasons = {part.strip(" ") for part in r.note.split("；")} - {""}
        if reasons:
            deals.append(sorted({f"note={x}" for x in reasons} | {f"{k}={r[c]}" for k, c in PROPERTY.items() if r[c] is not None}, key=str.encode))
    counts = Counter(c for items in deals for k in range(1, len(items) + 1) for c in itertools.combinations(items, k))
    n = len(deals)
    want = {
        c: (k, pytest.approx(k / n / math.prod(counts[i,] / n for i in c)))
        for c, k in counts.items()
        if len(c) > 1 and 100 * k >= n and any(i.startswith("note=") for i in c)
    }
    got = {tuple(r["items"]): (r.n_deals, r.lift) for r in queries.circumstance_patterns(spark, root).collect()}
    assert want and got == want


def test_no_noted_deals(spark, data_root):
    from landreg.operators.patterns import circumstance_patterns

    rows = load(spark, os.path.join(data_root, "sf0.001"), "deal_rows")
    assert circumstance_patterns(rows.where("note is null")).count() == 0
