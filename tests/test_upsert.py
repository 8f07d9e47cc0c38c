"""Current-deal upserts: idempotent, order-independent, equal to one pass over all rows."""

from __future__ import annotations

import itertools
import os
import re

from pyspark.sql import functions as F

from landreg.functions import period
from landreg.operators import upsert as up
from landreg.tables import load
from tests.helpers import as_bag


def test_upsert_order_and_reapply(spark, data_root, scratch):
    rows = load(spark, os.path.join(data_root, "sf0.001"), "deal_rows")
    older = rows.where(period("file_path") < "105")
    newer = rows.where(~(period("file_path") < "105"))
    one_pass = up.current_deals(up.current_state(rows), up.version_state(rows))

    want = as_bag(one_pass.collect())
    for name, batches in {"newest_first": (newer, older), "oldest_first": (older, newer), "repeated": (older, newer, newer)}.items():
        for batch in batches:
            up.upsert(batch, f"{scratch}/{name}")
        assert as_bag(up.current_deals(*up.read_state(spark, f"{scratch}/{name}")).collect()) == want
    up.compact(spark, f"{scratch}/repeated", f"{scratch}/compact")
    assert spark.read.parquet(f"{scratch}/compact/current").count() == len(want)
    assert as_bag(up.current_deals(*up.read_state(spark, f"{scratch}/compact")).collect()) == want
    assert one_pass.where(F.col("versions") > 1).count() > 0


def test_row_texts_keep_order_and_content(spark):
    """Whole rows travel as one text each: in the order of the rows, and back without loss. The texts are made up for the test."""
    texts = [None, "", "\0", "\0\1", "\1", "\1\1", "\1\2", "\2", "a", "a\0", "a\1b", "é", "\U0001f600"]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string").withColumn("text", up.row_text(["a", "b"]))
    parts = F.split("text", "\0")
    back = rows.select("a", "b", "text", up.from_row_text(parts, 0).alias("x"), up.from_row_text(parts, 1).alias("y")).orderBy(F.struct("a", "b")).collect()
    assert all((r.a, r.b) == (r.x, r.y) for r in back)
    assert [r.text for r in back] == [r.text for r in rows.orderBy("text").collect()] and len({r.text for r in back}) == len(texts) ** 2


def test_highest_row_of_odd_rows(spark):
    """One row per serial number, whether rows are ranked before they gather or after. The rows are made up for the test."""
    paths, prices, notes = ["b/99S4/A.csv", "b/100S1/A.csv", "b/x/A.csv"], [None, "", "9", "10", "x"], [None, "", "n"]
    versions = [*itertools.product(paths, prices, notes, [None, "d"])]
    rows = [(path, serial, price, note, district) for k, serial in enumerate([None, "", "S1", "S2"]) for path, price, note, district in versions[k * 20 :] * 2]
    frame = spark.createDataFrame(rows, "file_path string, serial_no string, total_price_ntd string, note string, district string")

    def rank(row: tuple) -> tuple:
        path, _, price, note, district = row
        return {paths[0]: 400, paths[1]: 401}.get(path, -1), int(price) if price in ("9", "10") else -1, *((v is not None, v or "") for v in (note, path, district))

    want = {serial: max((r for r in rows if r[1] == serial), key=rank) for serial in (None, "", "S1", "S2")}
    for few_each in (False, True):
        got = [tuple(r) for r in up.current_rows(frame, few_each).collect()]
        assert len(got) == len(want) and {r[1]: r for r in got} == want


def test_tasks_hold_compact_rows(spark, data_root, scratch):
    """Rows are sorted as one text each, before they gather and after; stored rows are sorted only once they have gathered."""

    def sorts(df) -> int:
        plan = df._jdf.queryExecution().executedPlan().toString()
        texts = re.findall(r"\bSort \[serial_no.*_row#\d+ DESC", plan)
        assert len(texts) == len(re.findall(r"\bSort \[", plan))
        return len(texts)

    rows = load(spark, os.path.join(data_root, "sf0.001"), "deal_rows")
    assert sorts(up.current_rows(rows)) == 2
    up.upsert(rows, f"{scratch}/state")
    assert sorts(up.read_state(spark, f"{scratch}/state")[0]) == 1
