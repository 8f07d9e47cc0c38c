"""Vectors as the vector operators take them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of rows with a vector: not null or empty, not all zero, every component finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    there = F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(finite & there, F.lit(False)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    flat = column.combine_chunks()
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return np.asarray(flat.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(flat), -1)


def hyperplanes(count: int, dimensions: int, seed: int) -> np.ndarray:
    """``count`` random directions, the same in every task."""
    return np.random.default_rng((seed, dimensions)).standard_normal((dimensions, count))


def codes(points: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """For each point and table, which side of ``bits`` random hyperplanes it lies on, as one number."""
    sides = points @ hyperplanes(tables * bits, points.shape[1], seed) > 0
    weights = np.uint64(1) << np.arange(bits - 1, -1, -1, dtype=np.uint64)
    return (sides.reshape(len(points), tables, bits) * weights).sum(axis=2, dtype=np.uint64)
