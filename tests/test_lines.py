"""Line parsing checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import os
from collections import defaultdict

import pytest

from landreg.sources import lines as ln
from landreg.tables import load


def split_fields(line: str) -> list[str | None]:
    text = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader([text])) if text != "" else [""]
    return [f if f != "" else None for f in fields]


def brute_force(rows):
    by_file = defaultdict(list)
    for r in rows:
        by_file[r.file_path].append((r.line_no, r.line))
    parsed, layouts, malformed, union = {}, defaultdict(list), {}, {}
    first_names = None
    for fp in sorted(by_file):
        lines = sorted(by_file[fp])
        numbered = dict(lines)
        banner, header = numbered.get(1), numbered.get(2)
        if header is None:
            continue
        bare = header[:-1] if header.endswith("\r") else header
        bare = bare.lstrip("﻿")
        layouts[bare].append(fp)
        names = split_fields(bare)
        if first_names is None:
            first_names = names
        for no, line in lines:
            if line in (banner, header):
                continue
            values = split_fields(line)
            parsed[(fp, no)] = {n: (values[i] if i < len(values) else None) for i, n in enumerate(names)}
            if len(values) != len(names):
                malformed[(fp, no)] = (len(values), len(names))
            union[(fp, no)] = values
    width = len(first_names)
    union = {k: [v[i] if i < len(v) else None for i in range(width)] for k, v in union.items()}
    return parsed, layouts, malformed, union, first_names


@pytest.fixture(scope="module")
def lines_and_truth(spark, data_root):
    lines = load(spark, os.path.join(data_root, "sf0.001"), "deal_lines")
    return lines, brute_force(lines.collect())


def test_parse_lines(lines_and_truth):
    lines, (parsed, *_rest) = lines_and_truth
    got = {(r.file_path, r.line_no): dict(r.fields) for r in ln.parse_lines(lines).collect()}
    assert got == parsed


def test_header_layouts(lines_and_truth):
    lines, (_p, layouts, *_rest) = lines_and_truth
    got = {r.header: (r.n_columns, list(r.columns), r.n_files, r.first_file) for r in ln.header_layouts(lines).collect()}
    want = {h: (len(split_fields(h)), split_fields(h), len(fs), min(fs)) for h, fs in layouts.items()}
    assert got == want


def test_malformed_lines(lines_and_truth):
    lines, (_p, _l, malformed, *_rest) = lines_and_truth
    got = {(r.file_path, r.line_no): (r.n_fields, r.n_header) for r in ln.malformed_lines(lines).collect()}
    assert got == malformed


def test_union_by_position(lines_and_truth):
    lines, (_p, _l, _m, union, names) = lines_and_truth
    rows = ln.union_by_position(lines).collect()
    assert all(list(r.names) == names for r in rows)
    assert {(r.file_path, r.line_no): list(r["values"]) for r in rows} == union


def test_odd_lines_made_up(spark):
    # Lines made up for the test: a BOM banner repeated without BOM mid-file, CR line ends,
    # a repeated header, a short line, a long line and a headers-only file.
    data = [
        ("x/1S1/A_lvr_land_A.csv", 1, "﻿甲,乙\r"),
        ("x/1S1/A_lvr_land_A.csv", 2, "a,b\r"),
        ("x/1S1/A_lvr_land_A.csv", 3, "1,2\r"),
        ("x/1S1/A_lvr_land_A.csv", 4, "甲,乙\r"),
        ("x/1S1/A_lvr_land_A.csv", 5, "a,b\r"),
        ("x/1S1/A_lvr_land_A.csv", 6, "3\r"),
        ("x/1S1/A_lvr_land_A.csv", 7, '4,"5,6",7\r'),
        ("x/1S1/B_lvr_land_B.csv", 1, "甲,乙"),
        ("x/1S1/B_lvr_land_B.csv", 2, "a,b"),
    ]
    lines = spark.createDataFrame(data, "file_path string, line_no long, line string")
    got = {r.line_no: dict(r.fields) for r in ln.parse_lines(lines).collect()}
    assert got == {
        3: {"a": "1", "b": "2"},
        4: {"a": "甲", "b": "乙"},
        6: {"a": "3", "b": None},
        7: {"a": "4", "b": "5,6"},
    }
    assert {r.line_no for r in ln.drop_banner(lines).collect()} == {2, 3, 4, 5, 6, 7}
    assert {(r.line_no, r.n_fields) for r in ln.malformed_lines(lines).collect()} == {(6, 1), (7, 3)}


def test_parse_lines_on_odd_tables(spark, data_root):
    sf = os.path.join(data_root, "odd")
    if not os.path.isdir(sf):
        pytest.skip("no odd tables")
    lines = load(spark, sf, "deal_lines")
    parsed, _layouts, malformed, *_rest = brute_force(lines.collect())
    got = {(r.file_path, r.line_no): dict(r.fields) for r in ln.parse_lines(lines).collect()}
    assert got == parsed
    got_bad = {(r.file_path, r.line_no): (r.n_fields, r.n_header) for r in ln.malformed_lines(lines).collect()}
    assert got_bad == malformed
