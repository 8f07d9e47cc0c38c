"""The register built from stored rows, landing files and archives, against plain Python; published releases and quick resales."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest
from pyarrow import parquet

from landreg import queries
from landreg.operators.resold import quick_resales
from landreg.plans import register, release
from landreg.sources.lines import HEADER_TO_COLUMN


def plain_rows(lines: list[str]) -> list[dict]:
    """Data lines of a file as registry columns."""
    if len(lines) < 2:
        return []
    names = next(csv.reader([lines[1].removesuffix("\r").removeprefix("﻿")]))
    data = [next(csv.reader([line.removesuffix("\r")]), []) for line in lines if line not in lines[:2]]
    return [{HEADER_TO_COLUMN[n]: v or None for n, v in zip(names, fields) if n in HEADER_TO_COLUMN} for fields in data]


def plain_register(root: str) -> list[tuple]:
    """The register by dictionaries and a sort, reading every version of every file."""
    deals, listing, text, archives = (parquet.read_table(f"{root}/{t}.parquet").to_pylist() for t in ("deal_rows", "deal_files", "deal_lines", "deal_archives"))
    versions = {}
    for row in deals:
        versions.setdefault(row["file_path"].split("/", 1)[1], [((0,), "store", [])])[0][2].append(row)
    landed = {}
    for row in sorted(text, key=lambda r: r["line_no"]):
        landed.setdefault(row["file_path"], []).append(row["line"])
    for row in listing:
        if row["size_bytes"]:
            age = (1, row["modified_at"], 1)
            versions.setdefault(row["file_path"].split("/", 1)[1], []).append((age, "landing", plain_rows(landed.get(row["file_path"], []))))
    for row in archives:
        _, batch, _, name = row["archive_path"].split("/")
        with zipfile.ZipFile(io.BytesIO(row["content"])) as opened:
            for member in opened.namelist():
                content = opened.read(member).decode()
                if content and "_lvr_land_" in member:
                    age = (1, row["modified_at"], 0)
                    versions.setdefault(f"{batch}/{name[:-4]}/{member}", []).append((age, "archive", plain_rows(content.removesuffix("\n").split("\n"))))
    best = {}
    for file, found in versions.items():
        _, source, rows = max(found, key=lambda v: v[0])
        year, quarter = file.split("/")[1].split("S")
        for row in rows:
            row = {c: row.get(c) for c in deals[0]} | {"file_path": file}
            price = row["total_price_ntd"]
            known = price is not None and price.isascii() and price.isdigit()
            whole = [(v is not None, (v or "").encode()) for v in (row["note"], *row.values())]
            rank = (int(year) * 4 + int(quarter), int(price) if known else -1, whole)
            if row["serial_no"] is not None and (row["serial_no"] not in best or rank > best[row["serial_no"]][0]):
                best[row["serial_no"]] = rank, source, row
    values = ("roc_date", "total_price_ntd", "unit_price_ntd_m2", "note")
    return [(serial, row["file_path"], source, *(row[v] for v in values)) for serial, (_, source, row) in best.items()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_register_equals_plain_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    got = queries.full_register_build(spark, root)
    assert got.columns == register.REGISTER_COLUMNS
    assert Counter(map(tuple, got.collect())) == Counter(plain_register(root))


def packed(members: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_newest_version_counts_and_broken_archives_are_reported(spark, scratch):
    """All files, serial numbers and prices are made up for the test."""
    head = "編號,總價\nserial number,total price NTD\n"
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    name = "b/108S1/{}_lvr_land_A.csv"
    columns = ("file_path", "serial_no", "roc_date", "total_price_ntd", "unit_price_ntd_m2", "note")
    stored = [(f"data/{name.format(c)}", f"{c}0", None, "1", None, None) for c in "ABCDE"]
    store = spark.createDataFrame(stored, ", ".join(f"{c} string" for c in columns))
    texts = {"A": (early, head + "A1,2\n"), "B": (late, head + "B1,2\n"), "C": (late, ""), "D": (late, head), "F": (early, head + "F1,2\n,9\n")}
    files = spark.createDataFrame([(f"landing/{name.format(c)}", len(t), at) for c, (at, t) in texts.items()], "file_path string, size_bytes long, modified_at timestamp")
    split = [(f"landing/{name.format(c)}", i, line) for c, (_, t) in texts.items() for i, line in enumerate(t.splitlines(), 1)]
    lines = spark.createDataFrame(split, "file_path string, line_no long, line string")
    members = {f"{c}_lvr_land_A.csv": head + f"{c}2,3\n" for c in "ABF"} | {"E_lvr_land_A.csv": "", "manifest.csv": "name,bytes\n"}
    archives = [("landing/b/zip/108S1.zip", early, packed(members)), ("landing/b/zip/108S2.zip", late, b"not an archive")]
    archived = spark.createDataFrame(archives, "archive_path string, modified_at timestamp, content binary")
    found, versions = register.build_register(store, files, lines, archived, f"{scratch}/all")
    assert sorted((r.serial_no, r.source) for r in found.collect()) == [("A1", "landing"), ("B1", "landing"), ("C0", "store"), ("E0", "store"), ("F1", "landing")]
    status = {(r.file and r.file[8], r.source): r.status for r in versions.collect()}
    assert status == {
        ("A", "store"): "replaced", ("B", "store"): "replaced", ("C", "store"): "used", ("D", "store"): "replaced", ("E", "store"): "used",
        ("A", "landing"): "used", ("B", "landing"): "used", ("C", "landing"): "empty", ("D", "landing"): "used", ("F", "landing"): "used",
        ("A", "archive"): "replaced", ("B", "archive"): "replaced", ("E", "archive"): "empty", ("F", "archive"): "replaced", (None, "archive"): "broken",
    }
    nothing, _ = register.build_register(store.limit(0), files.limit(0), lines.limit(0), archived.limit(0), f"{scratch}/none")
    assert nothing.count() == 0


def test_release_reports_levels_and_withholds_rare_places(spark, scratch):
    """All deals are made up for the test."""
    groups = [("甲路1號", "甲區", 5), ("乙路1號", "甲區", 4), ("3號", "甲區", 1), (None, None, 5), ("丙路", "乙區", 4)]
    deals = [("data/b/108S1/A_lvr_land_A.csv", f"{i}-{n}", a, d, str(n), None, None) for i, (a, d, count) in enumerate(groups) for n in range(count)]
    columns = ("file_path", "serial_no", "address", "district", "total_price_ntd", "unit_price_ntd_m2", "note")
    rows = spark.createDataFrame(deals, ", ".join(f"{c} string" for c in columns))
    cities = spark.createDataFrame([("B", "乙市")], "city_code string, city_name string")
    published, report = release.publish_release(rows.union(rows), cities, scratch)
    assert Counter((r.city, r.year, r.level, r.place) for r in published.collect()) == {
        (None, 108, "road", "甲路"): 5, (None, 108, "district", "甲區"): 5, (None, 108, "district", None): 5,
    }
    assert {r.level: r.n_deals for r in report.collect()} == {"road": 5, "district": 10, "withheld": 4}


def test_each_sale_is_compared_with_the_one_directly_before(spark):
    """All sales are made up for the test."""
    sold = [("s1", "1080101", "100"), ("s2", "1080101", "150"), ("s3", "1091231", "300"), ("s4", "1120101", "900"), ("s5", "1080230", "5"), ("s6", "1080105", "0")]
    rows = spark.createDataFrame(
        [("resale/b/108S1/A_lvr_land_A.csv", s, "甲路1號", d, " 住家用　", p, None) for s, d, p in sold],
        "file_path string, serial_no string, address string, roc_date string, main_use string, total_price_ntd string, note string",
    )
    cities = spark.createDataFrame([("A", "甲市")], "city_code string, city_name string")
    got = sorted((r.serial_no, r.bought_serial_no, r.days, r.gain) for r in quick_resales(rows, cities).collect())
    assert got == [("s2", "s1", 0, 0.5), ("s3", "s2", 730, 1.0)]
    assert quick_resales(rows.limit(0), cities).count() == 0
