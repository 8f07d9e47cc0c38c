"""Placing documents in shards by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks. A document descends from
the root: at each level every branch draws a hash of the document and the
branch's name, stretched by the branch's weight (the sum of its shards), and the
best draw wins. A branch wins in proportion to its weight, and the draws of the
others do not depend on it, so changing a weight moves documents only into or
out of the branches whose weight changed. A shard added as a region of its own
takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landreg.tables import written

#: Regions, racks and shards with their weights.
Tree = dict[str, dict[str, dict[int, float]]]
#: Documents that one task numbers at a time.
GROUP_ROWS = 100_000


def even_tree(shards: int, per_rack: int = 2, per_region: int = 4) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight, filling racks and regions in order."""
    tree: Tree = {}
    for shard in range(shards):
        region, rack = f"region{shard // per_region}", f"rack{shard // per_rack}"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _winner(key: Column, branches: Column) -> Column:
    """Of branches (name, weight, number), the number of the one with the shortest draw.

    Draws are exponential with the branch's weight as rate.
    """

    def draw(branch: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, branch["name"]), 11) + 0.5) / float(2**53)
        return F.struct((-F.ln(uniform) / branch["weight"]).alias("draw"), branch["number"].alias("number"))

    return F.array_min(F.transform(branches, draw))["number"]


def _branches(rows: list[tuple[str, float, int]]) -> Column:
    return F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight"), F.lit(i).alias("number")) for n, w, i in rows))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``tree`` gives a key; all null keys share one."""
    regions, racks, shards = [], [], []
    for region, inside in tree.items():
        below = []
        for rack, leaves in inside.items():
            below.append((f"{region}/{rack}", sum(leaves.values()), len(shards)))
            shards.append(_branches([(f"{region}/{rack}/{shard}", weight, shard) for shard, weight in leaves.items()]))
        regions.append((region, sum(weight for _, weight, _ in below), len(racks)))
        racks.append(_branches(below))
    region = _winner(key, _branches(regions))
    rack = _winner(key, F.get(F.array(*racks), region))
    return _winner(key, F.get(F.array(*shards), rack))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Rows with a ``slot`` in their shard, counted from 0 without gaps.

    A shard's rows are numbered in groups of bounded size, offset by the rows in
    the shard's groups before; rows with equal ids are numbered next to each other.
    """
    others = [c for c in sharded.columns if c.lower() != "slot"]
    sizes = written(sharded.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("n_groups")), "sharding-sizes")
    rows = sharded.select("shard", "doc_id", F.struct(*others).alias("row")).join(sizes, "shard")
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit("slot")), "n_groups"))
    earlier = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    counts = grouped.groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n"))
    starts = written(counts.select("shard", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")), "sharding-starts")
    in_group = Window.partitionBy("shard", "group").orderBy("doc_id")
    return grouped.join(starts, ["shard", "group"]).select("row.*", (F.col("start") + F.row_number().over(in_group) - 1).alias("slot"))


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``. Id and tree decide the shard; columns of these names are replaced."""
    others = [c for c in docs.columns if c.lower() != "shard"]
    return with_slots(docs.select(*others, shard_of(F.col("doc_id"), tree).alias("shard")))
