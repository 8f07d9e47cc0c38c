"""Registry input as it should not be: broken bytes, odd headers, over-long numbers. All rows are made up for the test."""

from __future__ import annotations

import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from landreg.functions import digits_int, parse_floors, roc_to_iso
from landreg.functions.text import csv_fields
from landreg.operators import quality, reports, sketches, upsert
from landreg.operators.components import connected_components
from landreg.plans.etl import run_archives_to_json, run_files_to_table
from landreg.sources.lines import parse_lines

CITIES = [("A", "甲市", "甲市")]
CITY_SCHEMA = "city_code string, city_name string, form_name string"


def test_every_line_of_damaged_files_is_loaded(spark, scratch):
    mark = b"\xef\xbb\xbf"
    files = {
        "marked.csv": mark + b"b1,b2\nx,y\n1,2\nb1,b2\nx,y\n\xff3,4\nb1,b2",
        "plain.csv": b"b1,b2\nx,,x\n1,2,3\nb1,b2\n1,2,3\n",
        "heads.csv": mark + b"b1\nx\n",
        "none.csv": b"",
    }
    for name, content in files.items():
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(content)
    table = run_files_to_table(spark, f"{scratch}/*.csv", f"{scratch}/table", f"{scratch}/report")
    assert sorted((os.path.basename(r.file_path), *r.fields.items()) for r in table.collect()) == [
        ("marked.csv", ("x", "1"), ("y", "2")),
        ("marked.csv", ("x", "b1"), ("y", "b2")),
        ("marked.csv", ("x", "b1"), ("y", "b2")),
        ("marked.csv", ("x", "\ufffd3"), ("y", "4")),
        ("plain.csv", ("x0", "1"), ("_c1", "2"), ("x2", "3")),
        ("plain.csv", ("x0", "1"), ("_c1", "2"), ("x2", "3")),
    ]
    report = spark.read.option("multiLine", "true").json(f"{scratch}/report/load-report.json").collect()
    assert {os.path.basename(r.file_path): (r.status, r.n_rows) for r in report} == {
        "marked.csv": ("loaded", 4), "plain.csv": ("loaded", 2), "heads.csv": ("loaded", 0), "none.csv": ("empty", 0)
    }


def test_numbers_do_not_end_in_a_newline(spark):
    row = spark.createDataFrame([("13\n", "1010213\n")], "n string, d string").select(digits_int("n"), parse_floors("n"), roc_to_iso("d")).first()
    assert row[0] is None and row[1] != 13


def test_commas_inside_quotes_anywhere_in_a_field(spark):
    lines = {'a,"b,c",d': 3, 'a"b,c"d,e': 2, 'a,"b""c,d"': 2, "a,,": 3, '"open,1,2': 1}
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", F.size(csv_fields("line")).alias("n"))
    assert {r.line: r.n for r in rows.collect()} == lines


def test_versions_tell_null_columns_apart(spark):
    rows = spark.createDataFrame([("S1", "有", None), ("S1", None, "有"), ("S1", None, "有")], "serial_no string, managed string, elevator string")
    assert upsert.version_state(rows).count() == 2


def test_unknown_cities_share_one_row(spark):
    rows = spark.createDataFrame(
        [("d/108S1/X_lvr_land_A.csv", "S1", "5", "1080101"), ("d/108S1/Y_lvr_land_A.csv", "S2", "6", "9" * 30 + "0101")],
        "file_path string, serial_no string, total_price_ntd string, roc_date string",
    )
    cities = spark.createDataFrame(CITIES, CITY_SCHEMA)
    assert [(r.city, r.n_serials) for r in reports.deal_volume_by_file(rows, cities).collect()] == [(None, 2)]
    assert [(r.city, r.n_deals) for r in reports.rolling_deal_counts(rows, cities).collect()] == [(None, 2)]
    assert [tuple(r) for r in reports.registration_lag(rows, cities).collect()] == [(None, 0, 1)]
    assert reports.late_registrations(rows).count() == 0


def test_overlong_price_is_quarantined(spark):
    rows = spark.createDataFrame([("1080101", "9" * 20, None, None, "五層")], "roc_date string, total_price_ntd string, unit_price_ntd_m2 string, building_area_m2 string, total_floors string")
    assert rows.select(quality.failed_rule()).first()[0] == "total_price_ntd: not an integer"


def test_repeats_are_found_without_shuffling_notes(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "deal_rows.parquet"))
    plan = reports.distinct_rows(rows, "serial_no")._jdf.queryExecution().executedPlan().toString()
    assert "note" not in plan[: plan.index("Project")]
    assert reports.distinct_rows(rows, "serial_no").count() == rows.distinct().count()


def test_sample_does_not_depend_on_scan_splits(spark, data_root):
    found = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("64k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "deal_rows.parquet"))
            found.append(sorted(r.serial_no for r in sketches.stratified_sample(rows, 0.02).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]


def test_long_chains_are_one_component(spark):
    links = spark.range(1000).select("id", (F.col("id") + 1).alias("next")).union(spark.createDataFrame([(5000, 5000)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1001)}, 5000: 5000}


def test_broken_archives_are_reported_and_left_out(spark, scratch):
    def archive(compressed: bool) -> bytes:
        held = io.BytesIO()
        with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED if compressed else zipfile.ZIP_STORED) as zf:
            header = "main use,building state,total floor number,transaction year month and day,The villages and towns urban district"
            zf.writestr("A_lvr_land_A.csv", f"banner\n{header}\n住家用,住宅大樓,十三層,1080102,中區\n")
            zf.writestr("E_lvr_land_A.csv", "")
        return held.getvalue()

    whole, damaged = archive(True), archive(False).replace("中區".encode(), "北區".encode())
    rows = [("x/108S1.zip", whole), ("x/108S2.zip", damaged), ("x/108S3.zip", whole[:60]), ("x/108S4.zip", None)]
    result = run_archives_to_json(
        spark, spark.createDataFrame(rows, "archive_path string, content binary"), spark.createDataFrame(CITIES, CITY_SCHEMA), f"{scratch}/out"
    )
    assert {(r.file_path, r.status) for r in result.files.collect()} == {
        ("108S1/A_lvr_land_A.csv", "loaded"),
        ("108S1/E_lvr_land_A.csv", "empty"),
        ("108S2/A_lvr_land_A.csv", "broken"),
        ("108S2/E_lvr_land_A.csv", "empty"),
        ("x/108S3.zip", "broken"),
        ("x/108S4.zip", "broken"),
    }
    assert result.documents.count() == 1


def test_duplicate_rows_travel_as_digests(spark):
    """Rows that differ only in a column that isn't returned are no copies, and such columns are not shuffled."""
    schema = "serial_no string, file_path string, total_price_ntd string, note string, district string, address string"
    copied, null = ("S1", "f", "1", None, "d", None), ("S1", "f", "1", None, "d", "")
    found = reports.duplicate_deal_rows(spark.createDataFrame([copied, copied, null, ("S1", "f", "1", None, None, "d"), ("S2", "f", "1", "n", "d", "a")], schema))
    assert [tuple(r) for r in found.collect()] == [("S1", "f", "1", None, 2)]
    keys = re.findall(r"hashpartitioning\(([^)]*)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("address" in k for k in keys)
