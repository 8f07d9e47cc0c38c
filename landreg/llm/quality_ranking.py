"""Text quality as a Bradley-Terry ranking learned from preference pairs.

A pair states that one document is better than another. The model gives every
text a strength, and the chance that one text is preferred over another is the
logistic function of the difference of their strengths. Strengths are linear in
features of the text, so ``fit`` minimises the logistic loss on feature differences.

The features describe how a text is written, not what about or in which language:
how often each kind of character follows each other kind, how many words and lines
differ, and how long words are. They are taken from the whole text.

Strengths have no zero point. The cut between good and bad is therefore a quantile:
the strength below which as large a share of the labelled documents lies as is
labelled bad. Scores place that cut at ``CUT``.

``fit`` learns from every labelled document. Each is paired with one of the other label
from its block, a group of about ``BLOCK`` documents drawn by a hash of their id. Where a
label is rare, its documents are in several blocks, so that none is without a partner.
Sums over the pairs and the quantile are Spark aggregations; the driver holds only these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.llm.cells import read_texts_in_small_batches
from landreg.tables import written

#: Labelled documents that find their partners among each other, and how many of either label there are at least, on average.
BLOCK = 2000
PARTNERS = 20
#: Penalty on the squared weights, for each pair.
PENALTY = 5e-4
#: Parts that a range of strengths is cut into to find the one at a given place.
PARTS = 1024
#: The score at the cut between good and bad.
CUT = 0.7

#: Characters that count as one kind; the others are letters of either case, digits, spaces, new lines and control characters.
MARKS = (".", ",;:", "!?", "'\"()-", "*#$%&@^~+=_", "|<>[]{}\\/`")
_KIND = np.zeros(256, np.int64)
_KIND[128:], _KIND[192:] = 1, 2
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[32], _KIND[10] = 3, 4, 5, 6, 7
for _kind, _marks in enumerate(MARKS, 8):
    _KIND[list(_marks.encode())] = _kind
KINDS = 8 + len(MARKS)
FEATURES = KINDS * KINDS + 3


@dataclass(frozen=True)
class QualityModel:
    """Strength of a text: ``weights`` times its features, less ``cut``."""

    weights: np.ndarray
    cut: float


def features(text: str | None) -> np.ndarray:
    """``FEATURES`` numbers between 0 and about 1; a text that is null or empty has only zeros."""
    seen = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(seen):
        return np.zeros(FEATURES)
    kinds = _KIND[seen]
    before = np.concatenate([[_KIND[10]], kinds[:-1]])
    follows = np.bincount(before * KINDS + kinds, minlength=KINDS * KINDS) / len(seen)
    words, lines = text.split(), text.split("\n")
    different = len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines)
    return np.concatenate([np.sqrt(follows), different, [min(1.0, len(seen) / max(1, len(words)) / 50)]])


def _slope_and_curve(difference: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss of pairs with these feature differences, without the penalty."""
    wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -50, 50)))
    return difference.T @ wrong, (difference * (wrong * (1 - wrong))[:, None]).T @ difference


def _newton(derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], width: int, penalty: float, steps: int) -> np.ndarray:
    weights = np.zeros(width)
    for _ in range(steps):
        slope, curve = derivatives(weights)
        step = np.linalg.solve(curve + penalty * np.eye(width), slope - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def rank(better: np.ndarray, worse: np.ndarray, penalty: float = 10.0, steps: int = 20) -> np.ndarray:
    """Weights that minimise the logistic loss of the pairs ``better[i]`` over ``worse[i]``, by Newton's method."""
    difference = better - worse
    return _newton(lambda weights: _slope_and_curve(difference, weights), difference.shape[1], penalty, steps)


def _summed(rows: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure``, an array of fixed length, over all rows; it gets the arrays in ``column`` as a matrix."""

    def by_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(np.stack(batch[column]).astype(float))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    parts = rows.where(F.col(column).isNotNull()).select(column).mapInPandas(by_task, "place long, value double")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy()


def _at_place(strengths: DataFrame, place: int) -> float:
    """The strength at ``place``, from 1, in rising order, found by counting."""
    low, high = strengths.agg(F.min("strength"), F.max("strength")).first()
    while low < high:
        part = F.least(F.floor((F.col("strength") - low) / (high - low) * PARTS), F.lit(PARTS - 1)).alias("part")
        inside = strengths.where(F.col("strength").between(low, high)).groupBy(part)
        for r in inside.agg(F.count(F.lit(1)).alias("n"), F.min("strength").alias("low"), F.max("strength").alias("high")).orderBy("part").collect():
            if place <= r.n:
                low, high = r.low, r.high
                break
            place -= r.n
    return low


def _paired(block: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with ``difference``: the better one's features less the worse one's, for a partner of the other label."""
    # Rows arrive in no fixed order; partners are taken from sorted ones, so that fits agree.
    values = np.stack(block["features"])
    order = np.lexsort([*values.T[:8], block["drawn"]])
    block, values = block.iloc[order], values[order]
    good = block["quality"].to_numpy() == 1
    difference = [None] * len(block)
    if good.any() and not good.all():
        partner = np.empty(len(block), int)
        for own in (good, ~good):
            partner[own] = np.resize(np.flatnonzero(~own), own.sum())
        difference = list(np.where(good, 1, -1).astype(np.float32)[:, None] * (values - values[partner]))
    return pd.DataFrame({"quality": block["quality"], "copy": block["copy"], "features": block["features"], "difference": difference})


def fit(docs: DataFrame, labels: DataFrame, seed: int = 1) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad) of the texts in ``docs`` (doc_id, text).

    Other labels, and labels without a document, teach nothing. A document labelled
    both ways counts for both. If either kind is missing there are no pairs, and the
    model gives all texts the score ``CUT``.
    """

    @F.pandas_udf("array<float>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float32))

    read_texts_in_small_batches(docs.sparkSession)
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    counts = {r.quality: r["count"] for r in known.join(docs.select("doc_id"), "doc_id").groupBy("quality").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0)
    blocks = -(-sum(counts.values()) // BLOCK)
    copies = {q: min(blocks, -(-PARTNERS * blocks // n)) for q, n in counts.items()}
    # Texts stay where they are read; only their features travel.
    rows = docs.select("doc_id", described("text").alias("features")).join(known, "doc_id")
    last = F.when(F.col("quality") == 1, copies[1] - 1).otherwise(copies[0] - 1)
    rows = rows.select("quality", "features", F.xxhash64("doc_id", F.lit(seed)).alias("drawn"), F.explode(F.sequence(F.lit(0), last)).alias("copy"))
    block = F.pmod(F.pmod("drawn", F.lit(blocks)) + F.col("copy"), F.lit(blocks)).alias("block")
    pairs = rows.groupBy(block).applyInPandas(_paired, "quality int, copy int, features array<float>, difference array<float>")
    pairs = written(pairs, "quality-pairs")

    documents = pairs.where("copy = 0")
    n, *sums = _summed(documents, "features", lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    mean, square = np.reshape(sums, (2, FEATURES)) / n
    spread = np.sqrt(np.maximum(square - mean * mean, 0)) + 1e-3

    def derivatives(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def measure(difference: np.ndarray) -> np.ndarray:
            slope, curve = _slope_and_curve(difference / spread, weights)
            return np.concatenate([slope, curve.ravel()])

        total = _summed(pairs, "difference", measure)
        return total[:FEATURES], total[FEATURES:].reshape(FEATURES, FEATURES)

    weights = _newton(derivatives, FEATURES, PENALTY * pairs.where("difference is not null").count(), 20) / spread

    @F.pandas_udf("double")
    def strength(values: pd.Series) -> pd.Series:
        return values.map(lambda x: float(x @ weights))

    strengths = written(documents.select(strength("features").alias("strength")), "quality-strengths")
    return QualityModel(weights, (_at_place(strengths, counts[0]) + _at_place(strengths, counts[0] + 1)) / 2)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, at least ``CUT`` for texts above the cut; a column of this name is replaced.

    Null and empty texts are scored by their features too, which are all zero.
    """
    read_texts_in_small_batches(docs.sparkSession)
    weights, cut, start = model.weights, model.cut, np.log(CUT / (1 - CUT))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        strengths = np.array([features(t) @ weights for t in texts]) - cut
        return pd.Series(np.where(strengths == 0, CUT, 1 / (1 + np.exp(-np.clip(strengths + start, -500, 500)))))

    return docs.select(*(f"`{c}`" for c in docs.columns if c.lower() != "score"), scored("text").alias("score"))
