"""Mixing sources to target weights by systematic sampling, with built-in Spark functions only.

The words of the mixture equal the words of the input. Sources, in order of
their names with null last, weigh ``WEIGHTS`` in turn; a source's target is its
share by weight, but at most ``MOST_REPEATS`` times its own words, and what such
sources leave is shared out again by weight.

A source's rate (target by size) is the expected number of copies of each of
its documents. Running sums of the rate over the source's documents, plus one random
offset, cross whole numbers; each crossing emits the document once. A document so
gets its rate rounded down or up, and neighbours of like length even each other out.
Half of the documents, drawn by a hash, come from the shortest to the longest and then
the others from the longest to the shortest, so that what the offset adds to the words
of one half it takes from the other. A source of a few documents can still miss its
target, but not on average: many such sources meet theirs together.

The running sums are split: a small table holds how many documents come before
each group of like length, and rows are only numbered within a group, so a
source with a large share of the corpus spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landreg.tables import written

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Documents that one task numbers at a time.
GROUP_ROWS = 100_000
_RESULTS = ("size", "source_size", "target", "copies")


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from rows of source and size.

    With sources ordered by how soon they reach their limit, the level at which
    every remaining source gets level * weight is fixed by what the sources
    before leave over; the first source that stays below its limit sets it.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(names) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    limit = MOST_REPEATS * F.col("source_size")
    soonest = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    given, weighed = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (limit, F.col("weight")))
    levels = sources.select(
        "*",
        ((F.sum("source_size").over(everything) - given) / (F.sum("weight").over(everything) - weighed)).alias("level"),
        F.row_number().over(soonest).alias("place"),
    )
    fits = F.col("level") * F.col("weight") <= limit
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("place"))).over(everything)
    return levels.select("source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target"))


def shortening() -> Column:
    """True for the documents of the second half, which is ordered from the longest to the shortest."""
    return F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 1


def _length_class(size: Column) -> Column:
    """Groups of like length in the order of the running sums."""
    rising = F.floor(4 * F.log2(size + 1)).cast("int")
    return F.when(shortening(), 1000 - rising).otherwise(rising)


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), parts)


def _groups(sizes: DataFrame) -> DataFrame:
    """Per group of like length: its source's size, target and rate, and the documents before it."""
    classes = sizes.groupBy("source", _length_class(F.col("size")).alias("length_class")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")
    )
    classes = written(classes.withColumn("parts", F.ceil(F.col("n") / GROUP_ROWS)), "mixture-classes")
    parted = sizes.withColumn("length_class", _length_class(F.col("size"))).alias("s").join(
        classes.select("source", "length_class", "parts").alias("c"),
        F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.length_class") == F.col("c.length_class")),
    )
    groups = parted.groupBy("s.source", "s.length_class", "parts", _part(F.col("parts")).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("length_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").alias("g")
    targets = source_targets(classes.select("source", "size")).alias("t")
    found = groups.join(targets, F.col("g.source").eqNullSafe(F.col("t.source"))).drop(F.col("t.source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return written(found.withColumn("rate", rate), "mixture-groups")


def offset_of(source: Column, seed: int) -> Column:
    """The random offset of a source, from 0 to below 1."""
    return F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)


def with_copies(docs: DataFrame, seed: int = 1, keep: tuple[str, ...] | None = None) -> DataFrame:
    """``docs`` with each document's size, its source's size and target, and its number of copies in the mixture.

    Documents without words belong to their source and add nothing to it. Equal
    input and seed give equal copies. Columns named as results are replaced. Only the
    columns ``keep`` of ``docs`` are returned, if given, which saves moving the texts.
    """
    others = [c for c in keep or docs.columns if c.lower() not in _RESULTS]
    keys = "source", "doc_id", word_count("text").alias("size")
    groups = _groups(written(docs.select(*keys), "mixture-sizes")).alias("g")
    joined = docs.select(F.struct(*others).alias("row"), *keys).alias("d").join(
        groups,
        F.col("d.source").eqNullSafe(F.col("g.source")) & (_length_class(F.col("size")) == F.col("length_class")) & (_part(F.col("parts")) == F.col("part")),
    )
    in_order = F.when(shortening(), -F.col("size")).otherwise(F.col("size"))
    in_group = Window.partitionBy("g.source", "length_class", "part").orderBy(in_order, F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    placed = joined.withColumn("place", F.col("before") + F.row_number().over(in_group))
    # Whole numbers that the running sum of the rate crosses at this row.
    until, after = (F.floor((F.col("place") - i) * F.col("rate") + offset_of(F.col("d.source"), seed)) for i in (1, 0))
    return placed.select("row.*", "size", "source_size", "target", (after - until).alias("copies"))


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixture itself: each row of ``docs`` as often as it is drawn, with the columns of ``docs``."""
    drawn = with_copies(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("whole_row")), seed, ("whole_row",)).where("copies > 0")
    return drawn.select("whole_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("whole_row.*")
