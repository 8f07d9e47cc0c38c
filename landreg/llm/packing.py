"""Packing documents into training sequences of several permitted lengths.

Lengths count characters, and every document part adds one for the symbol that
ends it. Documents longer than the longest sequence are cut into parts that
fill one. The parts of a block are placed from the longest to the shortest:

- Best fit: a part goes into the open sequence with the least room that holds it.
- If none holds it, a new sequence opens. For every permitted length, the parts
  still waiting show how full a sequence of that length would get; the length
  with the least cost per character placed is opened.
- At the end each sequence shrinks to the shortest permitted length that holds
  its contents.

The cost of a sequence grows with its length, plus the square of it for
attention, plus a fixed part. Tasks pack their rows as they stream in, a block
of bounded size at a time, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.llm.cells import read_texts_in_small_batches

LENGTHS = (1024, 2048, 4096, 8192)
#: Characters packed together.
BLOCK_CHARS = 16_000_000
#: Length at which attention costs as much as everything else, and the fixed cost of a sequence.
ATTENTION_LENGTH, FIXED_COST = 65_536, 128


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence of this length."""
    return FIXED_COST + length * (1 + length / ATTENTION_LENGTH)


class _Waiting:
    """Parts not yet placed, by length; ``present`` has a bit for each length that occurs."""

    def __init__(self, sizes: np.ndarray):
        self.count = np.bincount(sizes).tolist()
        self.present = sum(1 << int(s) for s in np.unique(sizes))

    def take(self, size: int) -> None:
        self.count[size] -= 1
        if not self.count[size]:
            self.present ^= 1 << size

    def fill(self, room: int) -> int:
        """Characters that the largest fitting parts, one length after the other, would put into ``room``."""
        left, fitting = room, self.present
        while left and (fitting := fitting & ((1 << (left + 1)) - 1)):
            size = fitting.bit_length() - 1
            left -= size * min(self.count[size], left // size)
            fitting ^= 1 << size
        return room - left


def best_fit(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """Each part's sequence number, and each sequence's final length. No part may exceed the longest length."""
    lengths = sorted(lengths)
    costs = {n: cost(n) for n in lengths}
    waiting = _Waiting(sizes)
    sequence = np.empty(len(sizes), np.int64)
    room: list[int] = []
    open_by_room: dict[int, list[int]] = {}
    rooms = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        waiting.take(size)
        if enough := rooms >> size:
            left = size + (enough & -enough).bit_length() - 1
            number = open_by_room[left].pop()
            if not open_by_room[left]:
                rooms ^= 1 << left
        else:
            left = min((n for n in lengths if n >= size), key=lambda n: costs[n] / (size + waiting.fill(n - size)))
            number = len(room)
            room.append(left)
        sequence[i] = number
        if left := left - size:
            if not open_by_room.setdefault(left, []):
                rooms |= 1 << left
            open_by_room[left].append(number)
    used = np.bincount(sequence, sizes, minlength=len(room)).astype(np.int64)
    return sequence, np.array(lengths)[np.searchsorted(lengths, used)]


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _pack_block(parts: pa.Table, first: int, lengths: Sequence[int]) -> pa.RecordBatch:
    parts = parts.combine_chunks()
    sizes = parts.column("size").to_numpy()
    sequence, final = best_fit(sizes, lengths)
    order = np.argsort(sequence, kind="stable")
    parts = parts.take(pa.array(order)).combine_chunks()
    offsets = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=len(final)))])
    column = {name: parts.column(name).combine_chunks() for name in ("doc_id", "part", "start", "text")}
    column = {name: c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for name, c in column.items()}
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.arange(first, first + len(final))),
            pa.array(final.astype(np.int32)),
            pa.array(np.bincount(sequence, sizes, minlength=len(final)).astype(np.int32)),
            *(_lists(offsets, c) for c in column.values()),
        ],
        names=["sequence_id", "capacity", "used", "doc_ids", "parts", "starts", "texts"],
    )


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per training sequence made from all texts of ``docs``.

    ``capacity`` is the sequence's length and ``used`` what its contents take,
    end symbols included. The lists name, in order, the documents, the number
    and first character (from 0) of each part, and hold the parts' texts. A null
    or empty text is one empty part. Repeated rows are packed as often as they
    occur. Other columns are ignored.
    """
    read_texts_in_small_batches(docs.sparkSession)
    longest = max(lengths) - 1
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{longest}}}+"), F.lit(0))
    cut = F.when(F.coalesce(F.length("text"), F.lit(0)) == 0, F.array(F.lit(""))).when(F.length("text") <= longest, F.array("text")).otherwise(cut)
    parts = docs.select("doc_id", F.posexplode(cut).alias("part", "text"))
    parts = parts.select("doc_id", "part", (F.col("part") * longest).alias("start"), "text", (F.length("text") + 1).cast("int").alias("size"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        held: list[pa.RecordBatch] = []
        chars = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                chars += int(np.sum(held[-1].column("size").to_numpy()))
                if chars >= BLOCK_CHARS:
                    yield (block := _pack_block(pa.Table.from_batches(held), number, lengths))
                    number, held, chars = number + block.num_rows, [], 0
        if chars:
            yield _pack_block(pa.Table.from_batches(held), number, lengths)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return parts.mapInArrow(
        packed,
        f"sequence_id long, capacity int, used int, doc_ids array<{kind}>, parts array<int>, starts array<int>, texts array<string>",
    )
