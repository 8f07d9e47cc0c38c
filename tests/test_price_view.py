"""The stored table of district prices follows its files; medians found by counting. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import statistics

from pyspark.sql import functions as F

from landreg import queries
from landreg.operators.reports import unit_price_by_district
from landreg.operators.selection import group_medians
from landreg.plans import price_view, refresh
from landreg.sources.lines import parse_lines, registry_columns
from landreg.tables import load
from tests.helpers import as_bag

COLUMNS = "file_path string, district string, roc_date string, main_use string, unit_price_ntd_m2 string"


def made_up_files(folder: str, names: list[str], seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for name in names:
        for _ in range(draw.randint(0, 12)):
            price = draw.choice(["0", None, "x", str(draw.randint(1, 9) * 1000), "70000"])
            rows.append((f"{folder}/b/{name}_lvr_land_A.csv", draw.choice(["甲區", "乙區", "甲區 ", None]), "1080101", draw.choice(["住家用", "住家用", "商業用"]), price))
    return rows


def test_updates_equal_a_full_recount(spark, scratch):
    cities = spark.createDataFrame([("A", "甲市"), ("B", "乙市")], "city_code string, city_name string")
    names = [f"{q}/{c}" for q in ("108S1", "108S2", "109S1") for c in "ABC"]
    store = spark.createDataFrame(made_up_files("data", names, 1), COLUMNS)
    view = price_view.create_price_view(store, cities, f"{scratch}/view")
    assert as_bag(view.collect()) == as_bag(unit_price_by_district(store, cities).collect())
    # The second download repeats the first; the last one empties every file it lists.
    downloads = [(names[2:6] + ["110S1/A"], 2), (names[2:6] + ["110S1/A"], 2), (names[:1], 3), (names + ["110S1/A"], None)]
    for number, (listed, seed) in enumerate(downloads, 1):
        rows = made_up_files("landing", listed, seed) if seed else []
        downloaded = spark.createDataFrame(rows, COLUMNS)
        listing = [(f"landing/b/{n}_lvr_land_A.csv", 9) for n in listed] + [("landing/b/108S2/C_lvr_land_A.csv", 0)]
        files = spark.createDataFrame(listing, "file_path string, size_bytes long")
        refresh.refreshed(store, files, downloaded).write.parquet(f"{scratch}/store{number}")
        store = spark.read.parquet(f"{scratch}/store{number}")
        for _ in range(2 if number == 1 else 1):  # an interrupted update is run again under its number
            view = price_view.update_price_view(files, downloaded, cities, f"{scratch}/view", number)
        assert as_bag(view.collect()) == as_bag(unit_price_by_district(store, cities).collect())
    assert view.count() == 0


def test_medians_by_counting_equal_a_sort(spark):
    draw = random.Random(5)
    values = {
        "even": [draw.randint(1, 50) for _ in range(1000)],
        "odd": [draw.random() for _ in range(999)],
        "wide": [10.0 ** draw.randint(-9, 12) for _ in range(500)],
        "one": [7],
        "two": [1, 4],
        "same": [3] * 50,
        None: [-5.5, 2, None, float("nan"), 9],
        "none": [None],
    }
    rows = spark.createDataFrame([(k, None if v is None else float(v)) for k, group in values.items() for v in group], "k string, v double")
    got = {r.g.k: (r.n, r.median) for r in group_medians(rows.select(F.struct("k").alias("g"), "v"), "g", "v").collect()}
    counted = {k: [v for v in group if v is not None and v == v] for k, group in values.items()}
    assert got == {k: (len(group), statistics.median(group)) for k, group in counted.items() if group}
    assert group_medians(rows.limit(0), "k", "v").count() == 0


def test_view_after_the_stored_download(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows, cities = load(spark, root, "deal_rows"), load(spark, root, "city_codes")
    downloaded = registry_columns(parse_lines(load(spark, root, "deal_lines")))
    renewed = refresh.refreshed(rows, load(spark, root, "deal_files"), downloaded)
    assert as_bag(queries.district_price_view(spark, root).collect()) == as_bag(unit_price_by_district(renewed, cities).collect())
