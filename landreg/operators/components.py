"""Connected components of a graph given as an edge table.

Alternates two local steps until the edges stop changing: every node links its
larger neighbours to the smallest node it sees (large star), then its smaller
neighbours too (small star). What remains is one star per component around its
smallest node, after a number of rounds that grows with the logarithm of the
longest chain. Nothing is collected; each round is written below the checkpoint
root, and a hub joined by a large share of all edges is only ever aggregated or
joined between written tables, whose skewed partitions Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "parent").union(links.select(F.col("parent"), F.col("node")))
    lowest = written(both.groupBy("node").agg(F.min("parent").alias("low")), "components-low")
    return (
        both.join(lowest, "node")
        .where(F.col("parent") > F.col("node"))
        .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("parent").alias("low"))
    moved = links.join(lowest, "node").where(F.col("parent") > F.col("low")).select(F.col("parent"), F.col("low"))
    return moved.union(lowest).toDF("node", "parent").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named by its smallest node.

    ``edges`` has two columns of one type, in either direction, repeats and
    loops allowed. Edges with a null end are left out; a node that only has a
    loop is a component of its own.
    """
    first, second = (F.col(f"`{c}`") for c in edges.columns)
    ends = edges.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("parent"))
    start = written(ends.where(first.isNotNull() & second.isNotNull()).distinct(), "components-edges")
    links = start.where(F.col("node") != F.col("parent"))
    before = None
    while True:
        links = written(_small_star(_large_star(links)), "components-round")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if now == before:
            break
        before = now
    linked = links.select("node", F.col("parent").alias("component"))
    lone = start.select(F.col("parent").alias("node")).distinct().join(linked, "node", "left_anti")
    return linked.union(lone.select("node", F.col("node").alias("component")))
