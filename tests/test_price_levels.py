"""Price levels over time: break points against all ways to cut, and the index against the model it states."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from landreg import queries
from landreg.operators.breaks import best_cuts, price_break_points
from landreg.operators.indices import hedonic_price_index, repeat_sales_index

COLUMNS = "serial_no string, file_path string, address string, roc_date string, unit_price_ntd_m2 string, district string, building_type string, building_area_m2 string"


def deal(i, quarter, price, district="甲區", kind="公寓", area="50", code="A", address="x"):
    date = f"{100 + quarter // 4}{quarter % 4 * 3 + 2:02}15"
    return str(i), f"data/b/110S1/{code}_lvr_land_A.csv", address, date, str(price), district, kind, area


@pytest.mark.parametrize("n, runs, shortest", [(16, 4, 4), (19, 4, 4), (14, 3, 2), (8, 2, 1)])
def test_cuts_equal_trying_all(n, runs, shortest):
    draw = random.Random(n)
    for _ in range(20):
        values = np.array([draw.choice([0.0, 1.0, 1.5]) + draw.random() / 10 for _ in range(n)])
        ways = [(0, *c, n) for c in itertools.combinations(range(1, n), runs - 1)]
        ways = [w for w in ways if all(b - a >= shortest for a, b in zip(w, w[1:]))]
        costs = [sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(w, w[1:])) for w in ways]
        assert tuple(best_cuts(values, runs, shortest)) == ways[int(np.argmin(costs))]
    assert best_cuts(np.zeros(16)) == [0, 4, 8, 12, 16]


def test_planted_breaks_are_found(spark):
    # Deals made up for the test: levels change at quarters 5, 11 and 16; another district has too few quarters.
    levels = [1000] * 5 + [2000] * 6 + [1500] * 5 + [3000] * 4
    rows = [deal(f"{q}-{i}", q, price + shift) for q, price in enumerate(levels) for i, shift in enumerate((-10, 0, 400))]
    rows += [deal(f"few{q}", q, 5, "乙區") for q in range(15)]
    cities = spark.createDataFrame([("A", "甲市")], "city_code string, city_name string")
    got = price_break_points(spark.createDataFrame(rows, COLUMNS), cities).orderBy("run").collect()
    assert [(r.district, r.run, r.first_quarter, r.last_quarter, round(r.price_level)) for r in got] == [
        ("甲區", 1, "100S1", "101S1", 1000), ("甲區", 2, "101S2", "102S3", 2000), ("甲區", 3, "102S4", "103S4", 1500), ("甲區", 4, "104S1", "104S4", 3000)
    ]


def test_index_solves_the_stated_least_squares(spark):
    draw = random.Random(1)
    rows, sold = [], []
    for i in range(400):
        q, d, t, area = draw.randint(0, 7), draw.choice(["甲區", "乙區", None]), draw.choice(["公寓", "華廈"]), draw.randint(20, 200)
        price = round(1e5 * math.exp(0.1 * q + (d == "甲區") * 0.5 - 0.2 * (t == "公寓") - 0.1 * math.log(area) + draw.gauss(0, 0.05)))
        rows.append(deal(i, q, price, d, t, str(area)))
        sold.append((q, d, t, math.log(area), math.log(price)))
    rows += [deal("no area", 3, 9, area="x"), deal("zero", 3, 9, area="0"), deal("other", 2, 77, code="B")]
    names = sorted({("q", s[0]) for s in sold}) + sorted({("d", s[1]) for s in sold}, key=str) + sorted({("t", s[2]) for s in sold}) + ["a"]
    matrix = np.zeros((len(sold) + len(names), len(names)))
    for row, (q, d, t, x, _) in zip(matrix, sold):
        row[[names.index(("q", q)), names.index(("d", d)), names.index(("t", t))]], row[-1] = 1, x
    for k, name in enumerate(names):
        matrix[len(sold) + k, k] = name[0] != "q"
    found = np.linalg.lstsq(matrix, np.array([s[-1] for s in sold] + [0.0] * len(names)), rcond=None)[0]
    counts = [sum(s[0] == q for s in sold) for q in range(8)]
    base = counts.index(max(counts))
    cities = spark.createDataFrame([("A", "甲市"), ("B", "乙市")], "city_code string, city_name string")
    got = {(r.city, r.quarter): (r.n_sales, r["index"]) for r in hedonic_price_index(spark.createDataFrame(rows, COLUMNS), cities).collect()}
    want = {("甲市", f"{100 + q // 4}S{q % 4 + 1}"): (counts[q], pytest.approx(100 * math.exp(found[q] - found[base]))) for q in range(8)}
    assert got == want | {("乙市", "100S3"): (1, 100)}


def test_quarters_without_a_chain_of_resales_have_no_index(spark):
    rows = [deal(1, 0, 100), deal(2, 1, 110), deal(3, 4, 50, address="y"), deal(4, 6, 70, address="y")]
    cities = spark.createDataFrame([("A", "甲市")], "city_code string, city_name string")
    got = repeat_sales_index(spark.createDataFrame(rows, COLUMNS), cities).orderBy("year", "quarter").collect()
    assert [r.price_index and round(r.price_index) for r in got] == [100, 110, None, None]


def test_whole_tables(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    breaks, index = queries.price_break_points(spark, root), queries.hedonic_price_index(spark, root)
    assert breaks.count() % 4 == 0 and breaks.where("price_level <= 0").count() == 0
    assert index.groupBy("city").agg(F.count_if(F.col("index") == 100).alias("n")).where("n < 1").count() == 0
