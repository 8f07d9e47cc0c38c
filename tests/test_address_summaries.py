"""Distinct addresses of spans of quarters against exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from landreg import queries
from landreg.functions.paths import parent_folder, period_index
from landreg.operators.reports import with_file_city
from landreg.plans import address_summaries
from landreg.tables import load


def test_every_span_is_close_to_the_exact_count(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = with_file_city(load(spark, root, "deal_rows"), load(spark, root, "city_codes"))
    addresses = {}
    for r in rows.select("city", parent_folder("file_path").alias("p"), period_index("file_path").alias("i"), "address").distinct().collect():
        addresses.setdefault(r.city, {}).setdefault((r.i, r.p), set()).add(r.address)
    exact = {}
    for city, quarters in addresses.items():
        for first in sorted(quarters):
            seen = set()
            for last in (q for q in sorted(quarters) if q >= first):
                seen |= quarters[last] - {None}
                exact[city, first[1], last[1]] = len(seen)
    got = {tuple(r)[:3]: r.n_addresses for r in queries.quarter_sketch_store(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_a_new_quarter_leaves_stored_ones_alone(spark, scratch):
    # Rows made up for the test.
    rows = [(f"data/b/{q}/A_lvr_land_A.csv", a) for q, held in {"99S4": "abc", "100S1": "cd", "100S2": "a"}.items() for a in held] + [("data/b/100S3/A_lvr_land_A.csv", None)]
    table = spark.createDataFrame(rows, "file_path string, address string")
    cities = spark.createDataFrame([("A", "甲市")], "city_code string, city_name string")
    for old in (True, False, False):
        part = table.where((F.col("file_path").contains("99S4") | F.col("file_path").contains("100S1")) == old)
        address_summaries.store_summaries(part, cities, f"{scratch}/store")
    got = {(r.first_period, r.last_period): r.n_addresses for r in address_summaries.addresses_by_span(spark, f"{scratch}/store").collect()}
    names = ["99S4", "100S1", "100S2", "100S3"]
    held = [set("abc"), set("cd"), set("a"), set()]
    assert got == {(names[i], names[j]): len(set().union(*held[i : j + 1])) for i in range(4) for j in range(i, 4)}
