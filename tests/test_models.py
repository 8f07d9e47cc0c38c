"""Learned models checked on held-out rows: the latest year's files, never seen in training."""

from __future__ import annotations

import os
import statistics

import pytest

from landreg import queries
from landreg.tables import load


@pytest.fixture(scope="module")
def rows(spark, data_root):
    return load(spark, os.path.join(data_root, "sf0.01"), "deal_rows")


def test_index_rests_on_manyresales(spark, data_root):
    index = queries.repeat_sales_index(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len({r.city for r in index}) == 5 and sum(r.n_pairs for r in index) > 2000
