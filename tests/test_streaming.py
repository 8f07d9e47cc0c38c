"""Streaming ingest over files written by the test, with a stop and restart between two arrivals.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import os
import time

from landreg.streaming import parking

BANNER = "鄉鎮市區,交易年月日,總樓層數,建物型態,主要用途,編號"
HEADER = "The villages and towns urban district,transaction year month and day,total floor number,building state,main use,serial number"


def write_file(root: str, rel: str, lines: list[str], mtime: float) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in [BANNER, HEADER, *lines]))
    os.utime(path, (mtime, mtime))


def test_parking_matches_in_any_order(spark, scratch):
    """Each row comes out once, however the arrivals are split into triggers, and nothing is kept in the state store."""
    from datetime import datetime, timedelta

    columns = {"details": "serial_no string, " + ", ".join(f"{c} string" for c in parking.DETAILS), "deals": "serial_no string, parking_type string"}
    place = ("flat", "9", "3", None)
    arrivals = [
        ("details", 0, ("S1", *place)), ("details", 0, ("S1", *place)), ("details", 1, ("S1", "lift", "9", "3", "B1")),
        ("details", 0, ("S2", *place)), ("details", 2, (None, *place)), ("details", 3, ("S5", *place)),
        ("deals", 4, ("S1", None)), ("deals", 5, ("S1", "flat")), ("deals", 1, ("S3", None)), ("deals", 6, ("S3", "flat")),
        ("deals", 2, ("S4", None)), ("deals", 2, (None, "flat")), ("deals", 40, ("S5", "flat")), ("deals", 20, ("S5", None)),
        ("details", 5, ("S1", *place)), ("details", 200, (None,) * 5), ("deals", 200, (None, None)),
    ]
    expected = [("S1", "matched", *place), ("S1", "matched", "lift", "9", "3", "B1"), ("S2", "no_deal", *place), (None, "no_deal", *place),
                ("S5", "matched", *place), ("S3", "no_details", *[None] * 4), (None, "no_details", *[None] * 4)]
    for name, cuts in {"at once": [17], "split": [3, 8, 13, 17], "by one": [1, 7, 15, 16, 17]}.items():
        base, done = f"{scratch}/{name}", 0
        for cut in cuts:
            for kind, schema in columns.items():
                rows = [(*row, datetime(2020, 1, 1) + timedelta(days=day)) for of, day, row in arrivals[done:cut] if of == kind]
                spark.createDataFrame(rows, f"{schema}, arrived timestamp").coalesce(1).write.mode("append").parquet(f"{base}/{kind}")
            done = cut
            details, deals = (spark.readStream.schema(f"{schema}, arrived timestamp").parquet(f"{base}/{kind}") for kind, schema in columns.items())
            query = parking.start_parking_matches(details, deals, f"{base}/matches", f"{base}/ckpt")
            query.awaitTermination()
            assert not query.lastProgress.stateOperators
        assert sorted(map(tuple, parking.matched_parking(spark, f"{base}/matches").collect()), key=str) == sorted(expected, key=str)
