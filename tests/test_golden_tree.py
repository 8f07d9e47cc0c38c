"""The whole job over a small hand-made file tree, as files and as ZIP archives.

All rows below are invented for the test. The tree covers a byte-order mark,
CRLF line ends, repeated header lines, a zero-byte file, a headers-only file,
a quoted comma, duplicates within and across files and both oldest-date modes.
"""

from __future__ import annotations

import io
import json
import os
import zipfile

from pyspark.sql import functions as F

from landreg.plans.etl import read_archives, run_archives_to_json, run_files_to_json

BANNER = "鄉鎮市區,交易年月日,總樓層數,建物型態,主要用途"
HEADER = "The villages and towns urban district,transaction year month and day,total floor number,building state,main use"

FILES = {
    "103S1/A_lvr_land_A.csv": [
        "甲區,1030215,十三層,住宅大樓(甲),住家用",
        "甲區,1030215,二十層,住宅大樓(甲),住家用",
        "乙區,1030215,15,住宅大樓,住家用",
        BANNER,
        HEADER,
        "甲區,1030110,十四層,住宅大樓,住家用",
        "甲區,1030301,十二層,住宅大樓,住家用",
        "甲區,1030302,,住宅大樓,住家用",
        "甲區,1030303,十五層,非住宅大樓,住家用",
        "甲區,,十五層,住宅大樓,商業用",
    ],
    "103S1/B_lvr_land_B.csv": ["丙區,991231,一百零一層,住宅大樓,住家用"],
    "103S1/E_lvr_land_A.csv": [",1030230,十五層,住宅大樓,住家用", "丁區,1030101,十五層,住宅大樓,住家用"],
    "103S1/F_lvr_land_A.csv": ['戊區,1030105,十三層,"住宅大樓(甲,乙)",住家用'],
    "103S1/H_lvr_land_B.csv": ["己區,1030106,十三層,住宅大樓,住家用"],
    "103S2/A_lvr_land_A.csv": ["甲區,1030215,十三層,住宅大樓(甲),住家用"],
    "103S2/B_lvr_land_B.csv": None,
    "103S2/E_lvr_land_A.csv": [],
}

DEFAULT_DOCS = [
    {"city": "高雄市", "time_slots": [
        {"date": "2014-02-30", "events": [{"type": "住宅大樓", "district": None}]},
        {"date": "2014-01-01", "events": [{"type": "住宅大樓", "district": "丁區"}]}]},
    {"city": "桃園市", "time_slots": [{"date": "2014-01-06", "events": [{"type": "住宅大樓", "district": "己區"}]}]},
    {"city": "新北市", "time_slots": [{"date": "2014-01-05", "events": [{"type": "住宅大樓(甲,乙)", "district": "戊區"}]}]},
    {"city": "台北市", "time_slots": [
        {"date": "2014-02-15", "events": [{"type": "住宅大樓", "district": "乙區"}, {"type": "住宅大樓(甲)", "district": "甲區"}]},
        {"date": "2014-01-10", "events": [{"type": "住宅大樓", "district": "甲區"}]}]},
    {"city": "台中市", "time_slots": [{"date": "2010-12-31", "events": [{"type": "住宅大樓", "district": "丙區"}]}]},
]

DROPPED_DOCS = [
    {"city": "高雄市", "time_slots": [{"date": "2014-02-30", "events": [{"type": "住宅大樓", "district": None}]}]},
    {"city": "桃園市", "time_slots": []},
    {"city": "新北市", "time_slots": []},
    {"city": "台北市", "time_slots": [
        {"date": "2014-02-15", "events": [{"type": "住宅大樓", "district": "乙區"}, {"type": "住宅大樓(甲)", "district": "甲區"}]}]},
    {"city": "台中市", "time_slots": []},
]


def file_bytes(rel: str, lines) -> bytes:
    if lines is None:
        return b""
    text = "".join(line + ("\r\n" if rel == "103S1/F_lvr_land_A.csv" else "\n") for line in [BANNER, HEADER, *lines])
    prefix = "﻿" if rel == "103S1/A_lvr_land_A.csv" else ""
    return (prefix + text).encode("utf-8")


def write_tree(root: str) -> None:
    for rel, lines in FILES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(file_bytes(rel, lines))


def cities(spark):
    return spark.createDataFrame(
        [("F", "新北市"), ("A", "台北市"), ("E", "高雄市"), ("H", "桃園市"), ("B", "台中市")], "city_code string, city_name string"
    )


def read_json(path: str):
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


def test_files_to_json_default(spark, scratch):
    root = os.path.join(scratch, "data")
    write_tree(root)
    out = os.path.join(scratch, "out")
    result = run_files_to_json(spark, root, cities(spark), out)
    assert read_json(os.path.join(out, "result-part1.json")) == DEFAULT_DOCS[:2]
    assert read_json(os.path.join(out, "result-part2.json")) == DEFAULT_DOCS[2:]
    docs = {r.city: (r.part, json.loads(r.doc)) for r in result.documents.collect()}
    assert docs == {d["city"]: (1 if i < 2 else 2, d) for i, d in enumerate(DEFAULT_DOCS)}
    status = {os.path.relpath(r.file_path.replace("file:", ""), root): r.status for r in result.files.collect()}
    assert status["103S2/B_lvr_land_B.csv"] == "empty"
    assert sum(1 for s in status.values() if s == "loaded") == 7
    report = {r["file_path"].split("data/")[-1]: (r["size_bytes"], r["status"]) for r in read_json(os.path.join(out, "load-report.json"))}
    assert report["103S2/B_lvr_land_B.csv"] == (0, "empty") and len(report) == 8
    # running again replaces the earlier output
    run_files_to_json(spark, root, cities(spark), out, drop_last_slot=True)
    assert read_json(os.path.join(out, "result-part1.json")) == DROPPED_DOCS[:2]
    assert read_json(os.path.join(out, "result-part2.json")) == DROPPED_DOCS[2:]
    raw = open(os.path.join(out, "result-part1.json"), encoding="utf-8").read()
    assert "高雄市" in raw  # non-ASCII text is written unescaped


def test_split_files_give_the_same_documents(spark, scratch):
    root = os.path.join(scratch, "data")
    write_tree(root)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        run_files_to_json(spark, root, cities(spark), os.path.join(scratch, "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert read_json(os.path.join(scratch, "out", "result-part1.json")) == DEFAULT_DOCS[:2]
    assert read_json(os.path.join(scratch, "out", "result-part2.json")) == DEFAULT_DOCS[2:]


def test_empty_part_is_empty_array(spark, scratch):
    root = os.path.join(scratch, "data")
    os.makedirs(os.path.join(root, "103S1"))
    with open(os.path.join(root, "103S1", "A_lvr_land_A.csv"), "wb") as fh:
        fh.write(file_bytes("x", ["甲區,1030215,十三層,住宅大樓,住家用"]))
    out = os.path.join(scratch, "out")
    run_files_to_json(spark, root, cities(spark), out)
    assert [d["city"] for d in read_json(os.path.join(out, "result-part1.json"))] == ["台北市"]
    assert read_json(os.path.join(out, "result-part2.json")) == []


def test_archives_to_json(spark, scratch):
    zips = os.path.join(scratch, "zip")
    os.makedirs(zips)
    for period in ("103S1", "103S2"):
        with zipfile.ZipFile(os.path.join(zips, f"{period}.zip"), "w") as zf:
            for rel, lines in FILES.items():
                if rel.startswith(period + "/"):
                    zf.writestr(rel.split("/", 1)[1], file_bytes(rel, lines))
            zf.writestr("manifest.csv", "name,size\n")
    out = os.path.join(scratch, "out")
    result = run_archives_to_json(spark, read_archives(spark, f"{zips}/*.zip"), cities(spark), out)
    assert read_json(os.path.join(out, "result-part1.json")) == DEFAULT_DOCS[:2]
    assert read_json(os.path.join(out, "result-part2.json")) == DEFAULT_DOCS[2:]
    members = result.files.where(F.col("status") == "empty").collect()
    assert [r.file_path for r in members] == ["103S2/B_lvr_land_B.csv"]


def test_zip_members_round_trip(spark, scratch):
    from landreg.sources.archives import zip_members

    buf = io.BytesIO()
    payload = {"a/": b"", "A_lvr_land_A.csv": "甲,乙\n".encode(), "empty.csv": b"", "manifest.csv": b"x"}
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in payload.items():
            zf.writestr(name, data)
    df = spark.createDataFrame([("landing/b/zip/108S1.zip", bytearray(buf.getvalue()))], "archive_path string, content binary")
    got = {r.member: (r.period, r.n_bytes, bytes(r.content)) for r in zip_members(df).collect()}
    assert got == {k: ("108S1", len(v), v) for k, v in payload.items() if not k.endswith("/")}
