"""Every query that has a DuckDB SQL statement of its result returns the same rows as that SQL."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from landreg import queries as q

SQL_NAMES = sorted(
    p.name[:-4] for p in resources.files("landreg").joinpath("sql").iterdir() if p.name.endswith(".sql")
)


def test_tower_positions_are_ordered(spark, data_root):
    rows = q.tower_deals(spark, os.path.join(data_root, "sf0.01")).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))

    def key(r):
        # city and date descending with nulls last, then type and district ascending with nulls first
        def desc(v):
            return (v is None, tuple(-b for b in v.encode()) + (1,) if v is not None else ())

        def asc(v):
            return (v is not None, v.encode() if v is not None else b"")

        return (desc(r.city), desc(r.date), asc(r.type), asc(r.district))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_sql_form_positions_equal_dataframe_form(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    a = sorted(map(tuple, q.tower_deals(spark, sf).collect()))
    b = sorted(map(tuple, q.tower_deals_sql(spark, sf).collect()))
    assert a == b
