"""Phrases whose words occur together far more often than apart, by partitioned mining.

A phrase is two to five words in a row without punctuation or a line break between
them. To find all phrases that occur at least ``support`` times in a language, the
corpus is cut into ``SHARDS`` shards. A phrase that often in the whole corpus occurs at
least ``support / SHARDS`` times in one of them, so each shard is mined completely at
that lower support, shortest phrases first: a phrase can only be frequent if all
shorter phrases in it are. What is frequent in any shard is then counted exactly over
the whole corpus.

Mining works on 64-bit hashes, and the union of the shards' frequent phrases is a
bitmap of ``FILTER_BITS`` bits, which has the same size for every corpus. Two phrases
that fall on one bit only add a phrase to be counted; the exact counts are kept by
text, so no result depends on a hash. A shard is spread over many tasks, and counts
are summed up within a task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landreg.llm.cells import read_texts_in_small_batches
from landreg.tables import written

LONGEST = 5
SUPPORT = 100
SHARDS = 4
FILTER_BITS = 1 << 27
#: Bytes of text worked on at once (about forty bytes of memory each), and phrases held before they are counted.
BLOCK_BYTES = 2_000_000
HELD_PHRASES = 4_000_000
#: Different phrases whose text and count a task holds before it passes them on (about 200 bytes of memory each).
HELD_TEXTS = 1_000_000
UNDETERMINED = "und"

_SPACE, _BREAK = 32, 255  # 255 is no byte of a UTF-8 text
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[65:91] += 32
_READ_AS[9] = _SPACE
_READ_AS[[*b".,;:!?\n\x0b\x0c\r"]] = _BREAK
_TABLE = _READ_AS.tobytes()
_random = np.random.default_rng(20240502)
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of a block of texts: where each starts and ends, its hash, and which follow the one before directly."""

    def __init__(self, texts: list[bytes], language: str):
        self.read = bytes([_BREAK]).join(texts).translate(_TABLE)
        seen = np.frombuffer(self.read, np.uint8)
        inside = np.concatenate([[False], (seen != _SPACE) & (seen != _BREAK), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        # A word's hash is the sum of its bytes' values times powers of a step, taken from running sums over the block.
        powers = np.full(len(seen) + 1, _STEP)
        powers[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[seen] * np.cumprod(powers)[:-1], dtype=np.uint64)])
        powers[1:] = _BACK
        hashes = (sums[self.ends] - sums[self.starts]) * np.cumprod(powers)[self.starts]
        own = np.uint64(int.from_bytes(language.encode("utf-8", "surrogatepass")[:64], "little") % (2**61 - 1))
        self.hashes = _mix(hashes + (self.ends - self.starts).astype(np.uint64) + _mix(own * _STEP))
        breaks = np.concatenate([[0], np.cumsum(seen == _BREAK)])[self.starts]
        self.joined = np.concatenate([[False], breaks[1:] == breaks[:-1]])[: len(breaks)]

    def phrases(self, longest: int, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: the length, the first words of phrases and their hashes.

        Phrases hold only shorter phrases that ``frequent`` marks; those of ``longest`` words aren't looked up themselves.
        """
        at, hashes = np.arange(len(self.starts)), self.hashes
        for length in range(1, longest + 1):
            if length > 1:
                # A phrase and the one that starts a word later make a phrase of one more word.
                follows = np.flatnonzero((at[1:] == at[:-1] + 1) & self.joined[np.minimum(at[:-1] + length - 1, len(self.joined) - 1)])
                at = at[follows]
                hashes = _mix(hashes[follows] * _STEP + self.hashes[at + length - 1])
            yield length, at, hashes
            if length < longest:
                known = marked(frequent, hashes)
                at, hashes = at[known], hashes[known]

    def text(self, first: int, length: int) -> str:
        return b" ".join(self.read[self.starts[first] : self.ends[first + length - 1]].split()).decode("utf-8", "replace")


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set in a bitmap of 64-bit words."""
    place = hashes % np.uint64(len(bits) * 64)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The texts of a task in blocks of one language."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            encoded = text.as_py().encode("utf-8", "surrogatepass")
            held.setdefault(language, []).append(encoded)
            sizes[language] = sizes.get(language, 0) + len(encoded)
            if sizes[language] >= BLOCK_BYTES or sum(sizes.values()) >= 4 * BLOCK_BYTES:
                largest = max(sizes, key=sizes.get)
                yield largest, Words(held.pop(largest), largest)
                del sizes[largest]
    for language, texts in held.items():
        yield language, Words(texts, language)


def _mined(spark: SparkSession, texts: DataFrame, length: int, frequent: np.ndarray, support: int) -> np.ndarray:
    """Bitmap of the phrases of ``length`` words that are frequent in at least one shard."""
    known = spark.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            columns = [pa.array(np.full(len(hashes), shard, np.int32)), pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "phrase", "n"])

        for _, words in _blocks(batches):
            *_, (_, _, hashes) = words.phrases(length, known.value)
            held.append(hashes)
            if sum(map(len, held)) > HELD_PHRASES:
                yield counted()
        if held:
            yield counted()

    counts = texts.mapInArrow(count, "shard int, phrase long, n long").groupBy("shard", "phrase").agg(F.sum("n").alias("n"))
    # Hashes are unsigned; a bitmap's size is a power of two, so their lowest bits are the place.
    place = F.col("phrase").bitwiseAND(F.lit(len(frequent) * 64 - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = counts.where(F.col("n") * SHARDS >= support).groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    known.unpersist()
    bits = np.zeros(len(frequent), np.uint64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def _summed_in_tasks(spark: SparkSession, texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(lang, phrase, words, n)`` of the phrases that ``frequent`` marks, summed up over all texts of a task."""
    known = spark.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], dict[str | None, int]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            while held:
                (language, length), found = held.popitem()
                columns = [pa.array([language] * len(found), pa.string()), pa.array(found.keys(), pa.string()), pa.array([length] * len(found), pa.int32()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])

        for language, words in _blocks(batches):
            totals = held.setdefault((language, 0), {})
            totals[None] = totals.get(None, 0) + len(words.starts)
            for length, at, hashes in words.phrases(LONGEST, known.value):
                kept = marked(known.value, hashes)
                _, first, counts = np.unique(hashes[kept], return_index=True, return_counts=True)
                found = held.setdefault((language, length), {})
                for i, n in zip(at[kept][first].tolist(), counts.tolist()):
                    phrase = words.text(i, length)
                    found[phrase] = found.get(phrase, 0) + n
            if sum(map(len, held.values())) > HELD_TEXTS:
                yield from counted()
        yield from counted()

    return texts.mapInArrow(count, "lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, support: int = SUPPORT) -> DataFrame:
    """``(lang, phrase, words, n)``: how often each phrase of one to ``LONGEST`` words occurs, if at least ``support`` times.

    A row without a phrase holds the number of all words of the language. Texts are
    compared with A to Z in lower case. Null texts have no words, and a null ``lang`` is ``und``.
    """
    spark = docs.sparkSession
    read_texts_in_small_batches(spark)
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    frequent = np.zeros(FILTER_BITS // 64, np.uint64)
    for length in range(1, LONGEST + 1):
        frequent |= _mined(spark, texts, length, frequent, support)
    counted = _summed_in_tasks(spark, texts, frequent).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return written(counted.where((F.col("n") >= support) | F.col("phrase").isNull()), "phrase-counts")


def collocations(docs: DataFrame, per_language: int, support: int = SUPPORT) -> DataFrame:
    """The ``per_language`` highest scoring phrases of each language, with ``rank`` from 1.

    A phrase that occurs ``a`` times is cut in two where that explains it best: with
    parts occurring ``l`` and ``r`` times among ``n`` words, its ``score`` is the least
    floor(1000 * a * n / (l * r)) over all cuts, the first one on ties. A phrase that
    only ever occurs inside one longer phrase is left out. Equal scores are ordered by
    ``a``, then by phrase.
    """
    counts = phrase_counts(docs, support)
    found = counts.where("words > 1").withColumn("parts", F.split("phrase", " "))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", first, length), " ")

    known = counts.where("words > 0").select("lang", "phrase", "n")
    cuts = found.select("lang", "phrase", "parts", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("words")).alias("rest"))
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    rated = (
        cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"])
        .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(20)) * cast(total as decimal(20))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    )
    best = rated.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    # If a longer phrase is as frequent, so is one that is a single word longer.
    shorter = F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words")))).alias("phrase")
    inside = found.where("words > 2").select("lang", shorter, F.col("n").alias("a")).distinct()
    kept = best.join(inside, ["lang", "phrase", "a"], "left_anti")
    rows = kept.select("lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score")

    order = F.desc("score"), F.desc("a"), F.col("phrase")
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(64))
    # First the best of each bucket of a language, so that no task orders all its phrases.
    leading = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("rank") <= per_language)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
