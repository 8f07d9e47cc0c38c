"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds its distinct shingles of five consecutive words (words
are runs of non-white-space after lower-casing A-Z; a shorter document is one
shingle). Two documents are linked when their sets overlap by at least three
quarters of their union, and a group is everything reachable over links.

1. One pass over the texts hashes each set and takes 128 MinHash samples.
   Documents with equal sets form a class, and its smallest id stands for it.
2. The samples are cut into 32 bands of four. A pair at the threshold shares a
   band with probability 0.999995. Sharing a band only makes two classes
   candidates: each band value links its classes to the smallest one, so a
   value shared by a large part of the corpus costs one row per class.
3. Each connected group of candidates is cut into cells of bounded text, and
   within a cell pairs are compared. The MinHash samples of both documents are
   folded into odd sketches, bitmaps in which each sample flips one bit, so the
   number of bits in which two sketches differ tells how many samples differ.
   Pairs whose sketches rule out the threshold are passed over; all others are
   confirmed on the full shingle sets. Pairs already in one group need no test.
4. A group that needs several cells shares some of its documents between them.
   Documents that this leaves outside the group's largest part are compared
   with the whole group if they fit in one cell. If they are more, as where loosely
   similar texts form a long chain, they are compared with the documents that share
   a band with them. So no link is lost at cell borders, and no document is sent
   to every cell of a group without end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.llm.cells import read_texts_in_small_batches, runs
from landreg.operators.components import connected_components
from landreg.tables import written

SHINGLE_WORDS = 5
#: Linked when 100 * intersection >= LINK_PERCENT * union.
LINK_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
#: Shingles held by one comparison task at a time (8 bytes each, plus their texts).
CELL_SHINGLES = 1_000_000
#: Documents of a large group that every one of its cells holds.
SHARED_PER_CELL = 16

_random = np.random.default_rng(20240501)
_WORD_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLE_FACTORS = _random.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(32)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> _SHIFT)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; empty without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for i in range(min(len(words), SHINGLE_WORDS)):
        mixed = _mix(mixed + hashed[i : i + n] * _WORD_FACTORS[i])
    return np.unique(mixed)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` minima of the set under different hash functions."""
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        part = shingles[i : i + 512, None] * _SAMPLE_FACTORS
        lowest = np.minimum(lowest, (part >> _SHIFT).min(axis=0))
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits as 64-bit words; a bit is set when an odd number of samples fall on it."""
    place = _mix(samples + np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(SKETCH_BITS)
    odd = (np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def sketch_limit(similarity: float, deviations: float = 5.0) -> int:
    """Most differing bits that two sketches of this similarity show, with a margin of standard deviations."""
    differing = SAMPLES * (1 - similarity) + deviations * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    bits = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return int(np.ceil(bits + deviations * (bits * (1 - bits / SKETCH_BITS)) ** 0.5 / 2))


def _text_hash(docs: DataFrame) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(docs["text"]).alias("text_hash")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None)
                bands.append(None)
                continue
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            rows = minhash(shingles).reshape(BANDS, BAND_ROWS)
            band = np.arange(1, BANDS + 1, dtype=np.uint64)
            for i in range(BAND_ROWS):
                band = _mix(band * _WORD_FACTORS[0] + rows[:, i])
            bands.append(band.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "digest", "bands"],
        )


def signatures(docs: DataFrame) -> DataFrame:
    """Per document the hash of its text, the size and digest of its shingle set and its band values."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _text_hash(docs)).mapInArrow(
        _sign, f"doc_id {kind}, text_hash long, n_shingles long, digest binary, bands array<long>"
    )


def _candidates(classes: DataFrame) -> DataFrame:
    """``(class, group_id)`` of classes that share a band with another one, directly or over others."""
    keys = classes.select("class", F.explode("bands").alias("band"))
    shared = written(
        keys.groupBy("band").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first < last"),
        "near-text-bands",
    )
    links = keys.join(shared, "band").where(F.col("class") != F.col("first")).select("class", "first")
    return connected_components(links).toDF("class", "group_id")


class _Links:
    """Union of classes by index."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, i: int, j: int) -> None:
        low, high = sorted((self.label[i], self.label[j]))
        self.label[self.label == high] = low


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links of each cell, as each class's smallest linked class within the cell."""
    limit = sketch_limit(LINK_PERCENT / 100)
    for cell in runs(batches, "cell"):
        ids = np.array(cell.column("class").to_pylist(), dtype=np.int64)
        outside = np.array(cell.column("outside").to_pylist(), dtype=bool)
        order = np.argsort(ids, kind="stable")
        ids, outside = ids[order], outside[order]
        texts = cell.column("text")
        sets = [shingle_set(texts[int(i)].as_py()) for i in order]
        sketches = np.stack([odd_sketch(minhash(s)) for s in sets])
        links = _Links(len(ids))
        every = outside.all()
        for i in range(len(ids)):
            # Rows marked outside face all others; the rest of such a cell has been compared before.
            open_to = links.label != links.label[i]
            open_to &= np.arange(len(ids)) > i if every else outside != outside[i]
            if not every and not outside[i]:
                continue
            (near,) = np.nonzero(open_to)
            near = near[np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1) <= limit]
            for j in near:
                if links.label[i] == links.label[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= LINK_PERCENT * (len(sets[i]) + len(sets[j]) - common):
                    links.join(i, j)
        (moved,) = np.nonzero(links.label != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[moved], pa.int64()), pa.array(ids[links.label[moved]], pa.int64())], names=["class", "other"]
        )


def _confirm(docs: DataFrame, firsts: DataFrame, cells: DataFrame) -> DataFrame:
    """Confirmed links among the classes placed in ``cells`` (class, cell, outside), by the texts of their ``firsts``."""
    placed = firsts.join(cells, "class")
    held = docs.join(placed, (docs["doc_id"] == placed["first_id"]) & (_text_hash(docs) == placed["first_hash"]))
    held = held.select("cell", "class", "outside", "text")
    found = held.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare, "class long, other long")
    return written(found, "near-text-links")


def _meetings(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Members of large groups (group_id, class, label, size, outside) with each ``meeting`` at which they are compared.

    A group whose outside members fit in one cell meets as a whole, and others by band value.
    """
    columns = ["class", "label", "size", "outside"]
    outside_size = F.sum(F.when(F.col("outside"), F.col("size")).otherwise(0))
    scattered = written(members.groupBy("group_id").agg(outside_size.alias("n")).where(F.col("n") > CELL_SHINGLES).select("group_id"), "near-text-scattered")
    whole = members.join(scattered, "group_id", "left_anti").select(F.xxhash64("group_id", F.lit("group")).alias("meeting"), *columns)
    by_band = members.join(scattered, "group_id", "left_semi").join(bands, "class").select(F.explode(F.array_distinct("bands")).alias("meeting"), *columns)
    return whole.union(by_band)


def _confirmed_groups(docs: DataFrame, firsts: DataFrame, candidates: DataFrame, bands: DataFrame) -> DataFrame:
    """``(class, component)`` of classes with a confirmed link, from ``candidates`` (class, group_id, size) and their ``bands``."""
    totals = written(
        candidates.groupBy("group_id").agg(F.ceil(F.sum("size") / CELL_SHINGLES).alias("n_cells"), F.count(F.lit(1)).alias("n_docs")),
        "near-text-totals",
    )
    draw = F.pmod(F.xxhash64("class"), F.lit(2**31))
    placed = candidates.join(totals, "group_id").select("*", F.pmod(draw, "n_cells").alias("part"), (draw * F.col("n_docs") / 2**31 < SHARED_PER_CELL).alias("shared"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)).alias("part")
    copies = placed.where("shared and n_cells > 1").select("class", "group_id", every_part)
    cells = placed.select("class", "group_id", "part").union(copies).distinct()
    links = _confirm(docs, firsts, cells.select("class", F.xxhash64("group_id", "part").alias("cell"), F.lit(True).alias("outside")))

    large = written(placed.where("n_cells > 1"), "near-text-large")
    if large.isEmpty():
        return connected_components(links).toDF("class", "component")
    labels = connected_components(links).toDF("class", "label")
    labelled = written(large.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class")), "near-text-labelled")
    main = labelled.groupBy("group_id", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("group_id").agg(F.max_by("label", F.struct("n", "label")).alias("main"))
    members = written(_meetings(labelled.join(main, "group_id").withColumn("outside", F.col("label") != F.col("main")), bands), "near-text-meetings")
    outside_size = F.sum(F.when(F.col("outside"), F.col("size")))
    meetings = members.groupBy("meeting").agg(
        F.ceil(F.sum("size") / CELL_SHINGLES).alias("n_parts"), F.ceil(outside_size / CELL_SHINGLES).alias("n_packs"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    # Where all documents have one label, they are in one group already.
    met = members.join(written(meetings.where("n_packs > 0 and low < high"), "near-text-mixed"), "meeting")
    met = met.withColumns({"part": F.pmod(draw, "n_parts"), "pack": F.pmod(F.xxhash64("class", F.lit(1)), "n_packs")})
    every_part = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    every_pack = F.explode(F.sequence(F.lit(0), F.col("n_packs") - 1)).alias("pack")
    across = F.xxhash64("meeting", "part", "pack").alias("cell")
    seekers = met.where("outside").select("class", "meeting", "pack", every_part).select("class", across, F.lit(True).alias("outside"))
    others = met.select("class", "meeting", "part", every_pack).select("class", across, F.lit(False).alias("outside"))
    more = _confirm(docs, firsts, seekers.union(others))
    return connected_components(links.union(more)).toDF("class", "component")


def _grouped(docs: DataFrame) -> DataFrame:
    """``near_duplicate_groups`` with each row's ``text_hash``.

    Classes are numbered, so that two texts of one id stay apart; the row with
    the smallest id, then hash, stands for a class and for a group.
    """
    read_texts_in_small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = written(signatures(docs), "near-text-signatures")
    named = signed.where(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    found = named.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("copies"))
    found = found.select("digest", "copies", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    classes = written(found.withColumn("class", F.monotonically_increasing_id()), "near-text-classes")
    same = (named["digest"] == classes["digest"]) & (named["doc_id"] == classes["first_id"]) & (named["text_hash"] == classes["first_hash"])
    firsts = written(named.join(classes, same).select("class", "n_shingles", "bands"), "near-text-firsts")
    sizes = firsts.groupBy("class").agg(F.sum("n_shingles").alias("size"))
    candidates = written(_candidates(firsts).join(sizes, "class"), "near-text-candidates")
    bands = firsts.select("class", "bands").dropDuplicates(["class"])
    groups = _confirmed_groups(docs, classes.select("class", "first_id", "first_hash"), candidates, bands)
    linked = written(classes.join(groups, "class").select("digest", "component", "first_id", "first_hash"), "near-text-linked")
    heads = linked.groupBy("component").agg(F.min(F.struct("first_id", "first_hash")).alias("head"))
    linked = linked.select("digest", "component").join(written(heads, "near-text-heads"), "component").select("digest", "head")
    copied = classes.where("copies > 1").join(linked, "digest", "left_anti").select("digest", F.struct("first_id", "first_hash").alias("head"))
    of_text = written(linked.union(copied), "near-text-components")
    first = F.col("head.first_id")
    return signed.join(of_text, "digest", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce(first, "doc_id")).alias("component_id"),
        F.coalesce((F.col("doc_id") == first) & (F.col("text_hash") == F.col("head.first_hash")), F.lit(True)).alias("kept"),
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id (smallest linked id) and kept.

    A text that is null or has no words has an empty set, links with nothing and
    is kept. Rows that repeat an id are each grouped by their own text; rows
    without an id get no component and are kept. Other columns are ignored.
    """
    return _grouped(docs).drop("text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id and its text are copies too, and one of them stays.
    Different texts under one id are different documents.
    """
    groups = written(_grouped(docs), "near-text-result")
    rows = groups.where("doc_id is not null").groupBy("doc_id", "text_hash")
    dropped = written(groups.where(~F.col("kept")).select("doc_id", "text_hash").distinct(), "near-text-dropped")
    repeated = written(rows.agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id", "text_hash"), "near-text-repeated")

    def listed(rows: DataFrame, among: DataFrame) -> Column:
        return (rows["doc_id"] == among["doc_id"]) & (_text_hash(rows) == among["text_hash"])

    kept = docs.join(dropped, listed(docs, dropped), "left_anti")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, listed(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, listed(kept, repeated), "left_anti").select(docs.columns).union(once.select(docs.columns))
