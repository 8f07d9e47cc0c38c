"""Scalar decoders: floor counts, ROC dates, paths and CSV fields, on hand-traced vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landreg.functions import (
    city_code,
    csv_fields,
    file_kind,
    floors_valid,
    is_real_date,
    parse_floors,
    period,
    roc_to_iso,
    source_tag,
)
from landreg.functions.sql import register_functions

FLOOR_VECTORS = [
    (None, 1, True),
    ("", 0, True),
    ("層", 0, True),
    ("零層", 0, True),
    ("五層", 5, True),
    ("十層", 10, True),
    ("十二層", 12, True),
    ("十三層", 13, True),
    ("一十三層", 13, True),
    ("二十層", 20, True),
    ("二十一層", 21, True),
    ("九十九層", 99, True),
    ("一百層", 100, True),
    ("一百零一層", 101, True),
    ("一百一", 101, True),
    ("一百十層", 110, True),
    ("一百二十三層", 123, True),
    ("13", 13, True),
    ("013", 13, True),
    ("13層", 13, True),
    ("１３", 13, True),
    (" 13", 0, True),
    ("-13", 0, True),
    ("13.0", 0, True),
    ("十三層 ", 10, True),
    ("地下三層", 3, True),
    ("二三", 3, True),
    ("廿一層", 1, True),
    ("一千二百", 200, True),
    ("不詳", 0, True),
    ("見其他登記事項", 0, True),
    ("百層", None, False),
    ("兩百層", None, False),
]

DATE_VECTORS = [
    ("1010213", "2012-02-13", True),
    ("1010229", "2012-02-29", True),
    ("991231", "2010-12-31", True),
    ("0991231", "2010-12-31", True),
    ("1020229", "2013-02-29", False),
    ("1030000", "2014-00-00", False),
    ("1030230", "2014-02-30", False),
    ("101abcd", "2012-ab-cd", False),
    ("10102", "1912-01-02", True),
    ("20120213", "3923-02-13", True),
    ("1090431", "2020-04-31", False),
    (None, None, False),
    ("", None, False),
    ("0213", None, False),
    ("abc0213", None, False),
    ("１０１0213", None, False),
]


def test_floor_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in FLOOR_VECTORS], "t string")
    got = df.select("t", parse_floors("t").alias("n"), floors_valid("t").alias("ok")).collect()
    assert [(r.t, r.n, r.ok) for r in got] == FLOOR_VECTORS


def test_floor_strict_raises(spark):
    df = spark.createDataFrame([("百層",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_floors("t", strict=True)).collect()


def test_date_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_VECTORS], "t string")
    iso = roc_to_iso("t")
    got = df.select("t", iso.alias("iso"), is_real_date(iso).alias("real")).collect()
    assert [(r.t, r.iso, r.real) for r in got] == DATE_VECTORS


def test_path_parts(spark):
    paths = [
        ("data\\103S1\\A_lvr_land_A.csv", "103_1_A_A", "A", "103S1", "A"),
        ("data\\103S1\\A_lvr_land_A_extra.csv", "103_1_A_a", "A", "103S1", "a"),
        ("data/108S4/H_lvr_land_B.csv", "108_4_H_B", "H", "108S4", "B"),
        ("landing/b000/110S2/F_lvr_land_A.csv", "110_2_F_A", "F", "110S2", "A"),
    ]
    df = spark.createDataFrame([(p[0],) for p in paths], "p string")
    got = df.select(source_tag("p"), city_code("p"), period("p"), file_kind("p")).collect()
    assert [tuple(r) for r in got] == [p[1:] for p in paths]


def test_csv_fields(spark):
    # Lines made up for the test, including a quoted comma, doubled quotes, a cut-off quote and a CR.
    lines = [
        ('a,,b', ["a", None, "b"]),
        (',a', [None, "a"]),
        ('"x,y",z', ["x,y", "z"]),
        ('a,', ["a", None]),
        ('"he said ""hi""",2', ['he said "hi"', "2"]),
        ('1,2\r', ["1", "2"]),
        ('', [None]),
        ('x,"open, to the end', ["x", "open, to the end"]),
        ('戊區,1030105,十三層,"住宅大樓(甲,乙)",住家用', ["戊區", "1030105", "十三層", "住宅大樓(甲,乙)", "住家用"]),
    ]
    df = spark.createDataFrame([(line,) for line, _ in lines], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [want for _, want in lines]


def test_sql_functions_match_columns(spark):
    cities = spark.createDataFrame(
        [("F", "新北市"), ("A", "台北市"), ("E", "高雄市"), ("H", "桃園市"), ("B", "台中市")], "city_code string, city_name string"
    )
    register_functions(spark, cities)
    floors = spark.createDataFrame([(t,) for t, _, _ in FLOOR_VECTORS], "t string")
    got = floors.select(F.expr("parse_floors(t)").alias("a"), parse_floors("t").alias("b")).collect()
    assert all(r.a == r.b for r in got)
    dates = spark.createDataFrame([(t,) for t, _, _ in DATE_VECTORS], "t string")
    got = dates.select(F.expr("roc_to_iso(t)").alias("a"), roc_to_iso("t").alias("b")).collect()
    assert all(r.a == r.b for r in got)
    tags = spark.createDataFrame([("103_1_A_B",), ("103_1_B_B",), ("108_4_H_B",), ("103_1_Z_A",), ("103_1",)], "t string")
    got = [r[0] for r in tags.select(F.expr("city_from_tag(t)")).collect()]
    assert got == ["台北市", "台中市", "桃園市", None, None]


def test_city_lookup_strict(spark):
    from landreg.operators.lookup import with_city

    cities = spark.createDataFrame([("A", "台北市")], "city_code string, city_name string")
    df = spark.createDataFrame([("A",), ("Z",)], "c string")
    assert sorted((r.c, r.city) for r in with_city(df, cities, F.col("c")).collect()) == [("A", "台北市"), ("Z", None)]
    with pytest.raises(Exception):
        with_city(df, cities, F.col("c"), strict=True).collect()


def test_overlong_years_give_null_not_errors(spark):
    from landreg.functions import gregorian_year

    text = "9" * 38 + "0101"
    row = spark.createDataFrame([(text,)], "t string").select(roc_to_iso("t").alias("iso"), gregorian_year("t").alias("y")).first()
    assert row.y is None
