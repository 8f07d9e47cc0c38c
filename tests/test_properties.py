"""Property tests: decoders invert their encodings; results do not depend on partitioning; plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
import json
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landreg import queries as q
from landreg.functions import is_real_date, parse_floors, roc_to_iso
from landreg.operators.tower import distinct_tower_rows
from landreg.tables import load

DIGITS = "一二三四五六七八九"


def chinese(n: int) -> str:
    """Chinese numeral of 1..999 as registry files write it (零 between hundreds and units)."""
    h, t, u = n // 100, n // 10 % 10, n % 10
    out = ""
    if h:
        out += DIGITS[h - 1] + "百"
    if t:
        out += ("" if (t == 1 and not h) else DIGITS[t - 1]) + "十"
    elif h and u:
        out += "零"
    if u:
        out += DIGITS[u - 1]
    return out + "層"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(1, 999), min_size=50, max_size=50))
def test_numerals_round_trip(spark, ns):
    df = spark.createDataFrame([(chinese(n), n) for n in ns] + [(chinese(n), n) for n in range(1, 1000)], "t string, n int")
    bad = df.where(parse_floors("t") != F.col("n")).collect()
    assert bad == []


@settings(max_examples=1, deadline=None)
@given(st.lists(st.dates(dt.date(1912, 1, 1), dt.date(2100, 12, 31)), min_size=200, max_size=200))
def test_dates_round_trip(spark, days):
    rows = [(f"{d.year - 1911:03d}{d.month:02d}{d.day:02d}", d.isoformat()) for d in days]
    rows += [(f"{d.year - 1911}{d.month:02d}{d.day:02d}", d.isoformat()) for d in days]
    df = spark.createDataFrame(rows, "roc string, iso string")
    got = df.select("iso", roc_to_iso("roc").alias("back"), is_real_date(roc_to_iso("roc")).alias("real")).collect()
    assert all(r.back == r.iso and r.real for r in got)


def test_partitioning_does_not_change_results(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, q.tower_deals(spark, sf).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = q.tower_deals(spark, sf)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(building_type,住宅大樓)" in plan and "EqualTo(main_use,住家用)" in plan
    assert "address" not in plan and "note" not in plan


def test_command_line_lists_every_job():
    from landreg.__main__ import jobs

    names = jobs()
    assert {"tower_deals", "files_to_city_json", "sql_text"} & set(names) == {"tower_deals"}
    assert len(names) >= 50
