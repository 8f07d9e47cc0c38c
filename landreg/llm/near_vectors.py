"""Near-duplicate vectors by random-hyperplane hashes, exact cosines and connected components.

Vectors are linked when their cosine is at least ``LEAST_COSINE``. Equal vectors
are first taken as one, with its number of copies. Each table then puts vectors
that lie on the same side of all its random hyperplanes into one bucket, where
all cosines are computed in double precision. The number of hyperplanes follows
from the number of vectors, so that buckets keep their size, and the number of
tables from ``MOST_MISSED``, the chance that a pair at the threshold shares no
bucket; closer pairs are missed far less.

A bucket larger than ``BLOCK_ROWS`` is cut into blocks that are compared two by
two, so a task stays small however many vectors lie together. Pairs are counted,
not listed: tasks return each vector's number of links and one vector that it is
connected to. A pair that shares several buckets counts in the first table only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.llm.cells import runs
from landreg.llm.vectors import codes, matrix, usable
from landreg.operators.components import connected_components
from landreg.tables import written

LEAST_COSINE = 0.9
MOST_MISSED = 0.002
BUCKET_ROWS = 1024
BLOCK_ROWS = 2048
SEED = 8


def table_plan(rows: int) -> tuple[int, int]:
    """Tables, and hyperplanes in each, for this many vectors."""
    bits = max(1, math.ceil(math.log2(max(2, rows / BUCKET_ROWS))))
    together = (1 - math.acos(LEAST_COSINE) / math.pi) ** bits
    return math.ceil(math.log(MOST_MISSED) / math.log(1 - together)), bits


def _links_in(points: np.ndarray, copies: np.ndarray, blocks: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its links not counted in an earlier table, and the first vector of its connected part.

    With several blocks, only pairs of different blocks count.
    """
    n = len(points)
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    links, label = np.zeros(n, np.int64), np.arange(n)
    several = (blocks != blocks[0]).any()
    for start in range(0, n, 512):
        rows = np.arange(start, min(start + 512, n))
        linked = points[rows] @ points.T >= LEAST_COSINE
        linked[np.arange(len(rows)), rows] = False
        if several:
            linked &= blocks[rows, None] != blocks[None, :]
        some = linked.any(axis=1)
        rows, linked = rows[some], linked[some]
        for row, others in zip(rows, linked):
            labels = label[others]
            if (labels != label[row]).any():
                joined = np.unique(np.append(labels, label[row]))
                label[np.isin(label, joined)] = joined[0]
        for table in earlier.T:
            linked &= table[rows, None] != table[None, :]
        links[rows] = linked @ copies
    return links, label


def _bucketed(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """A row for each vector and table."""
    kind = vectors.schema["embedding"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                sizes = np.array([len(v) for v in part.column("embedding")])
                for size in np.unique(sizes):
                    same = part.take(pa.array(np.flatnonzero(sizes == size)))
                    found = codes(matrix(pa.chunked_array([same.column("embedding")])), tables, bits, SEED).astype(np.int64)
                    for table in range(tables):
                        places = [pa.array(np.full(len(found), size, np.int32)), pa.array(np.full(len(found), table, np.int32)), pa.array(found[:, table])]
                        yield pa.RecordBatch.from_arrays([*places, *same.columns], names=["size", "table", "code", *same.schema.names])

    return vectors.mapInArrow(spread, f"size int, table int, code long, vec_id long, copies long, embedding {kind}")


def _found(bucketed: DataFrame, tables: int, bits: int) -> DataFrame:
    """``(vec_id, links, other)`` for vectors with links in a bucket."""
    bucket = ["size", "table", "code"]
    large = bucketed.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")).where("blocks > 1")
    placed = bucketed.join(written(large, "near-vectors-large"), bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    placed = placed.withColumn("block", block).withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.struct(F.least("block", "against"), F.greatest("block", "against"))
    cells = placed.select(F.xxhash64(*bucket, pair).alias("cell"), "table", "block", "vec_id", "copies", "embedding")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, "cell"):
            if cell.num_rows < 2:
                continue
            ids, copies, blocks = (cell.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
            order = np.argsort(ids)
            points = matrix(cell.column("embedding"))[order]
            earlier = codes(points, tables, bits, SEED)[:, : cell.column("table")[0].as_py()]
            links, label = _links_in(points, copies[order], blocks[order], earlier)
            ids, linked = ids[order], np.bincount(label, minlength=len(label))[label] > 1
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[label[linked]])], names=["vec_id", "links", "other"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "vec_id long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id (smallest id reachable over links) and kept.

    Null, empty and all-zero vectors and those with a null or non-finite
    component link with nothing and are kept. Only vectors of the same length
    are compared. Rows that repeat an id are each linked by their own vector. Other
    columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding")
    valid = usable(vectors).withColumn("vec_id", F.col("vec_id").cast("long"))
    distinct = valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    # Different vectors may share an id, so that they are told apart by a number of their own.
    distinct = written(distinct.withColumn("number", F.monotonically_increasing_id()), "near-vectors-distinct")
    tables, bits = table_plan(distinct.count())
    bucketed = written(_bucketed(distinct.select(F.col("number").alias("vec_id"), "copies", "embedding"), tables, bits), "near-vectors-buckets")
    found = written(_found(bucketed, tables, bits).toDF("number", "links", "other"), "near-vectors-links")
    groups = written(connected_components(found.select("number", "other")).toDF("number", "part"), "near-vectors-parts")
    smallest = groups.join(distinct.select("number", "vec_id"), "number").groupBy("part").agg(F.min("vec_id").alias("component_id"))
    groups = groups.join(smallest, "part").select("number", "component_id")
    links = found.groupBy("number").agg(F.sum("links").alias("links"))
    of_vector = distinct.join(links, "number", "left").join(groups, "number", "left").where("copies > 1 or links is not null")
    of_vector = of_vector.select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    joined = vectors.join(written(of_vector, "near-vectors-groups"), "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
