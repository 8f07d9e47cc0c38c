"""Running a Python step over groups of rows that arrive sorted, many groups to a task.

Grouped pandas functions start a frame per group, which costs more than the
work when groups hold two or three rows. Here a task reads its sorted rows as
Arrow batches and hands on each run of equal keys; a run may span batches, and
only one run is held at a time. Callers bound the size of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Most rows of a table with whole texts that go to Python at once.
TEXT_ROWS = 1000


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table per run of rows with equal ``key``; keys must arrive sorted."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        changes = pc.indices_nonzero(pc.not_equal(keys.slice(1), keys.slice(0, batch.num_rows - 1)))
        starts = [0, *(i + 1 for i in changes.to_pylist()), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            part = batch.slice(start, end - start)
            if held and keys[start].as_py() != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
            held_key = keys[start].as_py()
    if held:
        yield pa.Table.from_batches(held)


def read_texts_in_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``TEXT_ROWS`` rows, as ten thousand long texts may not fit a worker."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_ROWS:
        spark.conf.set(name, str(TEXT_ROWS))
