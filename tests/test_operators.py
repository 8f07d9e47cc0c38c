"""Operators without SQL, checked against brute force on built or given rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from landreg import queries as q
from landreg.functions import city_code, period
from landreg.operators import linkage, sketches
from landreg.operators.lookup import with_position
from landreg.operators.ordered import with_previous
from landreg.tables import load


def test_with_previous_matches_window_lag(spark):
    # A skewed key: one key holds most rows, plus nulls in the carried value.
    rows = [("hot", i, f"v{i}" if i % 7 else None) for i in range(400)]
    rows += [(f"k{i % 13}", i, f"w{i}") for i in range(120)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = {(r.k, r.t): r.prev_v for r in with_previous(df, ["k"], ["t"], ["v"], partitions=6).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): r.p for r in df.select("k", "t", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


def test_with_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("x"))
    got = with_position(df, [F.col("x").desc()], partitions=5).collect()
    assert sorted(r.pos for r in got) == list(range(1, 1001))
    assert all(r.x == 1000 - r.pos for r in got)


def test_property_linkage_matches_union_find(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    rows = load(spark, sf, "deal_rows")
    got = {r.serial_no: (r.property_id, r.n_serials) for r in linkage.property_linkage(rows).collect()}
    data = rows.select("serial_no", city_code("file_path").alias("c"), "address").collect()
    parent = {r.serial_no: r.serial_no for r in data}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in data:
        if r.address is None or "~" in r.address:
            continue
        key = (r.c, r.address)
        if key in first:
            a, b = find(first[key]), find(r.serial_no)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
        else:
            first[key] = r.serial_no
    comps = defaultdict(list)
    for s in parent:
        comps[find(s)].append(s)
    want = {}
    for members in comps.values():
        pid = min(members, key=lambda s: s.encode())
        for s in members:
            want[s] = (pid, len(members))
    assert got == want


def test_linkage_made_up_chain(spark):
    # Made-up rows: a chain of serials linked through two addresses, a range address that must not link.
    rows = [
        ("d/1S1/A_lvr_land_A.csv", "S3", "路1號"),
        ("d/1S1/A_lvr_land_A.csv", "S2", "路1號"),
        ("d/1S1/A_lvr_land_A.csv", "S2", "路2號"),
        ("d/1S1/A_lvr_land_A.csv", "S1", "路2號"),
        ("d/1S1/A_lvr_land_A.csv", "S4", "路1~30號"),
        ("d/1S1/A_lvr_land_A.csv", "S5", "路1~30號"),
        ("d/1S1/B_lvr_land_B.csv", "S6", "路1號"),
        ("d/1S1/A_lvr_land_A.csv", "S7", None),
    ]
    df = spark.createDataFrame(rows, "file_path string, serial_no string, address string")
    got = {r.serial_no: (r.property_id, r.n_serials) for r in linkage.property_linkage(df).collect()}
    assert got == {
        "S1": ("S1", 3), "S2": ("S1", 3), "S3": ("S1", 3),
        "S4": ("S4", 1), "S5": ("S5", 1), "S6": ("S6", 1), "S7": ("S7", 1),
    }


def test_sketches_within_tolerance(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = load(spark, sf, "deal_rows")
    cities = load(spark, sf, "city_codes")
    exact = {
        (r.city, r.year): (r.n, r.n_rows)
        for r in rows.join(cities, city_code("file_path") == F.col("city_code"), "left")
        .groupBy(F.col("city_name").alias("city"), F.substring_index(period("file_path"), "S", 1).cast("int").alias("year"))
        .agg(F.count_distinct("address").alias("n"), F.count(F.lit(1)).alias("n_rows"))
        .collect()
    }
    got = {(r.city, r.year): (r.n_addresses, r.n_rows) for r in sketches.approx_distinct_addresses(rows, cities).collect()}
    assert got.keys() == exact.keys()
    for k, (n, n_rows) in exact.items():
        assert abs(got[k][0] - n) <= 0.05 * n and got[k][1] == n_rows

    prices = defaultdict(list)
    for r in rows.join(cities, city_code("file_path") == F.col("city_code"), "left").select("city_name", "unit_price_ntd_m2").collect():
        if r.unit_price_ntd_m2 and r.unit_price_ntd_m2.isascii() and r.unit_price_ntd_m2.isdigit() and int(r.unit_price_ntd_m2) > 0:
            prices[r.city_name].append(int(r.unit_price_ntd_m2))
    for r in sketches.approx_unit_price_quantiles(rows, cities).collect():
        vals = sorted(prices[r.city])
        n = len(vals)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n

    total = rows.count()
    counts = Counter(
        (r.city_name, r.district)
        for r in rows.join(cities, city_code("file_path") == F.col("city_code"), "left").select("city_name", "district").collect()
        if r.district is not None
    )
    got = {(r.city, r.district): r.est_rows for r in sketches.district_heavy_hitters(rows, cities).collect()}
    for k, n in counts.items():
        if n >= 0.05 * total:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.04 * total and abs(est - counts[k]) <= 0.01 * total


def test_stratified_sample_reproducible_and_balanced(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    a = q.stratified_deal_sample(spark, sf, 0.01, 5).collect()
    b = q.stratified_deal_sample(spark, sf, 0.01, 5).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    rows = load(spark, sf, "deal_rows")
    strata = Counter((r.c, r.p) for r in rows.select(city_code("file_path").alias("c"), period("file_path").alias("p")).collect())
    kept = Counter((fp.split("/")[-1].split("_")[0], fp.split("/")[-2]) for fp in (r.file_path for r in a))
    for key, n in strata.items():
        assert abs(kept[key] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_repeat_sales_index_recovers_known_index(spark):
    # Made-up resales: prices follow an exact index (x1.0, x1.1, x1.21, x0.9 over four quarters
    # of ROC year 108) for several addresses, plus a range address and a land-only row that must not count.
    from landreg.operators.indices import repeat_sales_index

    true = {1: 1.0, 2: 1.1, 3: 1.21, 4: 0.9}
    months = {1: "02", 2: "05", 3: "08", 4: "11"}
    rows = []
    k = 0
    for a, base in enumerate([100000, 150000, 90000]):
        for q in (1, 2, 3, 4):
            if (a + q) % 4 == 0:
                continue
            k += 1
            rows.append((f"d/108S{q}/A_lvr_land_A.csv", f"S{k}", f"路{a}號", f"108{months[q]}10", str(round(base * true[q]))))
    rows.append(("d/108S1/A_lvr_land_A.csv", "X1", "路1~30號", "1080210", "100000"))
    rows.append(("d/108S4/A_lvr_land_A.csv", "X2", "路1~30號", "1081110", "900000"))
    df = spark.createDataFrame(rows, "file_path string, serial_no string, address string, roc_date string, unit_price_ntd_m2 string")
    cities = spark.createDataFrame([("A", "台北市")], "city_code string, city_name string")
    got = {(r.year, r.quarter): r.price_index for r in repeat_sales_index(df, cities).collect()}
    assert set(got) == {(2019, q) for q in true}
    for q, v in true.items():
        assert abs(got[(2019, q)] - 100 * v) < 1e-3 * 100


def test_validation_splits_every_row(spark, data_root, scratch):
    from landreg.operators.quality import TYPED_COLUMNS, write_validated

    sf = os.path.join(data_root, "odd")
    rows = load(spark, sf, "deal_rows")
    write_validated(rows, load(spark, sf, "city_codes"), f"{scratch}/typed", f"{scratch}/quarantine")
    typed = spark.read.parquet(f"{scratch}/typed")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert typed.columns == TYPED_COLUMNS
    assert typed.count() + quarantine.count() == rows.count()
    assert quarantine.count() > 0 and quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.drop("reason").columns == rows.columns
