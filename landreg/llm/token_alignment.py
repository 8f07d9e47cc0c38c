"""Alignment of the tokens that two tokenizers give for the same text.

Both tokenizers cut a text into byte ranges. The ranges of two tokens overlap or
they don't; overlapping ones are linked, and everything linked directly or over
other tokens is a group: the shortest stretches that both tokenizers cut out alike.

Groups come from pointer jumping. Every token points to the token overlapping it
that reaches farthest to the right, itself included. Replacing each pointer by the
pointer's own pointer doubles its reach, so after a number of rounds that grows with
the logarithm of the longest group all tokens of a group point to its last token.
The rounds run over whole batches of texts at once.

``link_statistics`` adds how common each link is: in how many documents of the
corpus the two vocabulary entries are linked.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.llm.cells import read_texts_in_small_batches
from landreg.tables import written

#: How a byte-level vocabulary's tokenizer cuts a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned at once (about fifty bytes of memory each); a longer text is aligned by itself.
BLOCK_BYTES = 2_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: int>>"


class ByteLevelTokens:
    """A byte-level BPE vocabulary file (JSON) whose ids follow the order of its merges.

    Texts get a space in front. Special tokens inside a text are plain text.
    """

    def __init__(self, content: bytes):
        import tiktoken

        described = json.loads(content)
        # The file writes each byte as a character: visible Latin-1 ones as themselves, the rest from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
        special = {token["id"] for token in described["added_tokens"]}
        ids = {bytes(byte_of[c] for c in entry): i for entry, i in described["model"]["vocab"].items() if i not in special}
        self.entries = [b""] * (1 + max(ids.values()))
        for entry, i in ids.items():
            self.entries[i] = entry
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(" " + text)


class PieceTokens:
    """A sentence-piece model file, which puts a space before each text itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [(i, self._model.id_to_piece(i)) for i in range(self._model.get_piece_size())]
        self.entries = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


def terminals(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of tokens given by their end offsets, both ending at the same offset.

    All tokens are numbered by end offset, those of A first where ends are equal.
    Returns the numbers of A's and of B's tokens, and for each number that of the
    last token in its group.
    """
    number_a = np.arange(len(ends_a)) + np.searchsorted(ends_b, ends_a, "left")
    number_b = np.arange(len(ends_b)) + np.searchsorted(ends_a, ends_b, "right")
    farthest = np.empty(len(ends_a) + len(ends_b), np.int64)
    farthest[number_a] = number_b[np.searchsorted(ends_b, ends_a, "left")]
    across = np.searchsorted(ends_a, ends_b, "left")
    farthest[number_b] = np.where(ends_a[across] > ends_b, number_a[across], number_b)
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return number_a, number_b, farthest
        farthest = doubled


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of an A token and a B token whose ranges overlap."""
    first = np.searchsorted(ends_b, np.concatenate([[0], ends_a[:-1]]), "right")
    counts = np.searchsorted(ends_b, ends_a, "left") - first + 1
    a = np.repeat(np.arange(len(ends_a)), counts)
    return a, np.arange(len(a)) + np.repeat(first - np.cumsum(counts) + counts, counts)


class Aligner:
    """Aligns blocks of texts; holds both vocabularies with their entries' lengths and printed ids."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.sizes = [np.array([len(e) for e in t.entries]) for t in (a, b)]
        # An id is followed by a comma, or by what ends its tokenizer's part of a group.
        self.printed = [[f"{i}{end}" for end in (",", last) for i in range(len(t.entries))] for t, last in ((a, "|"), (b, ";"))]

    def _encoded(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids, none where their bytes don't give the text back."""
        if not text:
            return [], []
        whole = b" " + text.encode("utf-8", "surrogatepass")
        both = self.a.encode(text), self.b.encode(text)
        if all(b"".join(map(t.entries.__getitem__, ids)) == whole for t, ids in zip((self.a, self.b), both)):
            return both
        return [], []

    def __call__(self, texts: list[str | None]) -> pa.RecordBatch:
        """One row of ``ALIGNED`` for each text."""
        encoded = [self._encoded(t) for t in texts]
        n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
        if not n_a.sum():
            none = pa.array(np.zeros(len(texts), np.int64))
            empty = pa.array([[]] * len(texts), LINKS)
            return pa.RecordBatch.from_arrays([none, none, none, none, pa.array([""] * len(texts)), empty], names=NAMES)
        a, b = (np.fromiter((i for e in encoded for i in e[side]), np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        number_a, number_b, last = terminals(ends_a, ends_b)
        doc_of_a = np.repeat(np.arange(len(texts)), n_a)
        doc_of_b = np.repeat(np.arange(len(texts)), n_b)

        closing_a = np.append(last[number_a[1:]] != last[number_a[:-1]], True)
        closing_b = last[number_b] == number_b
        groups = np.bincount(doc_of_b[closing_b], minlength=len(texts))
        order = np.argsort(np.concatenate([last[number_a] * 2, last[number_b] * 2 + 1]), kind="stable")
        names_a = map(self.printed[0].__getitem__, (a + closing_a * len(self.a.entries)).tolist())
        names_b = map(self.printed[1].__getitem__, (b + closing_b * len(self.b.entries)).tolist())
        printed = np.array([*names_a, *names_b], object)[order].tolist()
        starts = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        texts_of_groups = ["".join(printed[s:e])[:-1] for s, e in zip(starts, starts[1:])]

        in_a, in_b = overlaps(ends_a, ends_b)
        n_links = np.bincount(doc_of_a[in_a], minlength=len(texts))
        width_a, width_b = len(self.a.entries), len(self.b.entries)
        keys, counts = np.unique((doc_of_a[in_a] * width_a + a[in_a]) * width_b + b[in_b], return_counts=True)
        linked = pa.StructArray.from_arrays(
            [pa.array((keys // width_b % width_a).astype(np.int32)), pa.array((keys % width_b).astype(np.int32)), pa.array(counts.astype(np.int32))],
            fields=list(LINKS.value_type),
        )
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * width_a * width_b)
        links = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), linked, type=LINKS)
        return pa.RecordBatch.from_arrays([*map(pa.array, (n_a, n_b, groups, n_links, texts_of_groups)), links], names=NAMES)


LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())]))
NAMES = ["n_a", "n_b", "n_groups", "n_links", "groups", "links"]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``BLOCK_BYTES`` together, with the place of their first."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        value = text.as_py()
        if held and size + len(value or "") > BLOCK_BYTES:
            yield start, held
            start, held, size = i, [], 0
        held.append(value)
        size += len(value or "")
    if held:
        yield start, held


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and both tokenizers' aligned tokens.

    ``n_a`` and ``n_b`` count the tokens of the byte-level and of the sentence-piece
    vocabulary, ``n_groups`` the groups and ``n_links`` the overlapping pairs. ``groups``
    lists the ids as ``a1,a2|b1;a3|b2,b3``, and ``links`` each pair of ids once, with how
    often it overlaps in the text. Texts that are null or empty, or that a vocabulary
    doesn't give back byte for byte, have no tokens: zeros and an empty ``groups``.
    Other columns are ignored; each row is a document of its own, whatever its id.

    Both files are read here and sent to the tasks, which need not reach the paths.
    """
    read_texts_in_small_batches(docs.sparkSession)
    contents = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    files = docs.sparkSession.sparkContext.broadcast(contents)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokens(files.value[0]), PieceTokens(files.value[1]))
        for batch in batches:
            for start, texts in _blocks(batch.column("text")):
                found = aligner(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), *found.columns], names=["doc_id", *NAMES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, {ALIGNED}")


def link_statistics(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with how common they are.

    A pair of ids counts once for every document that links it. ``count_sum`` adds up
    the counts of all the document's links, and ``n_best`` is the number of links whose
    count is the highest that their A id has with any B id.

    The table of counts holds one row per pair of ids that occurs. Spark sends it to
    all tasks only while it is small, and else joins by shuffling.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    links = rows.select("row", F.inline("links"))
    counts = written(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")), "token-link-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    rated = written(counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).alias("best")), "token-link-ranks")
    sums = (
        links.join(rated, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("n")).alias("count_sum"))
    )
    found = rows.drop("links").join(sums, "row", "left").drop("row")
    return found.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")})


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
