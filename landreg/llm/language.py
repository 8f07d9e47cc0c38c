"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in windows of ``WINDOW`` bytes, in
both directions, and gives every byte position a probability for each language.
A document's probabilities are the mean over all its positions, so every byte
counts, however long the text is.

``fit`` trains in numpy by backpropagation through time on a bounded sample:
``PER_LANGUAGE`` distinct windows of labelled texts per language, drawn over all
labelled rows by a hash of the window. ``predict`` runs in Spark tasks and
holds a few thousand windows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landreg.llm.cells import read_texts_in_small_batches

WINDOW = 64
UNITS = 8
#: Training windows per language, the bound of the sample that reaches the driver.
PER_LANGUAGE = 2000
#: Buckets in which the windows of a language are drawn before the whole sample is.
BUCKETS = 64
#: Places in each text where a training window may start.
PER_TEXT = 3
STEPS, BATCH = 240, 128
#: Windows that a task labels at once.
BLOCK = 2048

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and the weights of the forward and the backward network.

    Per direction: input weights (256 bytes and one padding symbol, by 3 * UNITS
    for reset, update and candidate), recurrent weights, the candidate's
    recurrent bias, and output weights; ``bias`` is shared by the outputs.
    """

    languages: tuple[str, ...]
    directions: tuple[dict[str, np.ndarray], ...] = ()
    bias: np.ndarray | None = None


def _steps(w: dict[str, np.ndarray], symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (time, unit, window) of one direction; ``keep`` gets what training needs."""
    n = w["recur"].shape[0]
    hidden = np.zeros((n, symbols.shape[1]), np.float32)
    states = np.empty((len(symbols), n, symbols.shape[1]), np.float32)
    recur, candidate_bias = w["recur"].T.copy(), w["bias"][:, None]
    for t, seen in enumerate(symbols):
        inputs = w["input"][seen].T
        from_past = recur @ hidden
        gates = np.tanh((inputs[: 2 * n] + from_past[: 2 * n]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        past = from_past[2 * n :] + candidate_bias
        candidate = np.tanh(inputs[2 * n :] + gates[:n] * past)
        if keep is not None:
            keep.append((hidden, gates, past, candidate))
        hidden = candidate + gates[n:] * (hidden - candidate)
        states[t] = hidden
    return states


def _gradients(w: dict[str, np.ndarray], symbols: np.ndarray, kept: list, from_output: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time for one direction; ``from_output`` is the loss gradient of each state."""
    n = w["recur"].shape[0]
    out = {k: np.zeros_like(v) for k, v in w.items() if k != "output"}
    carried = np.zeros_like(from_output[0])
    for t in range(len(symbols) - 1, -1, -1):
        before, gates, past, candidate = kept[t]
        reset, update = gates[:n], gates[n:]
        d_hidden = from_output[t] + carried
        d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
        d_update = d_hidden * (before - candidate) * update * (1 - update)
        d_reset = d_candidate * past * reset * (1 - reset)
        d_recur = np.concatenate([d_reset, d_update, d_candidate * reset])
        np.add.at(out["input"], symbols[t], np.concatenate([d_reset, d_update, d_candidate]).T)
        out["recur"] += before @ d_recur.T
        out["bias"] += (d_candidate * reset).sum(axis=1)
        carried = d_hidden * update + w["recur"] @ d_recur
    return out


def _probabilities(model: LanguageModel, symbols: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
    """Language probabilities (time, language, window) and the states of both directions, in reading order."""
    ahead, back = model.directions
    states = [
        _steps(ahead, symbols, keep and keep[0]),
        _steps(back, symbols[::-1], keep and keep[1])[::-1],
    ]
    scores = ahead["output"].T @ states[0] + back["output"].T @ states[1] + model.bias[:, None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True), states


def train(symbols: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], seed: int = 1) -> LanguageModel:
    """Fit the network to windows (window, position) of bytes, 256 for padding, with one label index each."""
    draw = np.random.default_rng(seed)
    n, k = UNITS, len(languages)

    def fresh() -> dict[str, np.ndarray]:
        return {
            "input": draw.normal(0, 0.3, (257, 3 * n)).astype(np.float32),
            "recur": draw.normal(0, 0.35, (n, 3 * n)).astype(np.float32),
            "bias": np.zeros(n, np.float32),
            "output": draw.normal(0, 0.3, (n, k)).astype(np.float32),
        }

    model = LanguageModel(languages, (fresh(), fresh()), np.zeros(k, np.float32))
    params = [w for d in model.directions for w in d.values()] + [model.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    order = np.concatenate([draw.permutation(len(symbols)) for _ in range(-(-STEPS * BATCH // len(symbols)))])
    for step in range(1, STEPS + 1):
        rows = order[(step - 1) * BATCH : step * BATCH]
        seen = symbols[rows].T
        kept: tuple[list, list] = ([], [])
        error, states = _probabilities(model, seen, kept)
        error[:, labels[rows], np.arange(len(rows))] -= 1
        error *= (seen != 256)[:, None, :] / np.float32(max(1, (seen != 256).sum()))
        grads = []
        for i, w in enumerate(model.directions):
            from_output = w["output"] @ error
            backwards = slice(None, None, -1 if i else 1)
            own = _gradients(w, seen[backwards], kept[i], from_output[backwards])
            own["output"] = np.einsum("tnb,tkb->nk", states[i], error)
            grads += [own[name] for name in w]
        grads.append(error.sum(axis=(0, 2)))
        rate = 0.02 * (1 - step / (STEPS + 1))
        for p, g, a, b in zip(params, grads, first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p -= (rate * a / (1 - 0.9**step) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as (window, position), the last of each text padded, and each one's text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts])
    symbols = np.full(int(counts.sum()) * WINDOW, 256, np.int16)
    starts = (np.cumsum(counts) - counts) * WINDOW
    for start, text in zip(starts, texts):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return symbols.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def fit(docs: DataFrame, seed: int = 1) -> LanguageModel:
    """Learn the languages in ``lang`` from ``text``; rows where either is null teach nothing."""
    chars = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    starts = F.array(*(F.pmod(F.xxhash64("text", F.lit(i)), chars).cast("int") + 1 for i in range(PER_TEXT)))
    windows = F.transform(starts, lambda start: F.substring("text", start, F.lit(WINDOW)))
    drawn = docs.where("text is not null and lang is not null").select("lang", F.explode(windows).alias("window"))
    drawn = drawn.where(F.col("window").rlike(r"\p{L}")).distinct()
    drawn = drawn.withColumn("draw", F.xxhash64("window", F.lit(seed)))
    # First the sample of each bucket of a language, so that no task ranks all its windows.
    sample = drawn
    for group in (["lang", F.pmod("draw", F.lit(BUCKETS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "window"))
        sample = sample.withColumn("place", place).where(F.col("place") <= PER_LANGUAGE)
    rows = sample.orderBy("lang", "place").collect()
    languages = tuple(sorted({r.lang for r in rows}))
    if not languages:
        return LanguageModel(())
    symbols, _ = _windows([r.window.encode("utf-8", "surrogatepass")[:WINDOW] for r in rows])
    return train(symbols, np.array([languages.index(r.lang) for r in rows]), languages, seed)


def document_probabilities(model: LanguageModel, texts: list[bytes]) -> np.ndarray:
    """Mean language probabilities over all byte positions of each text."""
    sums = np.zeros((len(texts), len(model.languages)))
    symbols, owner = _windows(texts)
    for start in range(0, len(symbols), BLOCK):
        seen = np.ascontiguousarray(symbols[start : start + BLOCK].T)
        each, _ = _probabilities(model, seen)
        each *= (seen != 256)[:, None, :]
        np.add.at(sums, owner[start : start + BLOCK], each.sum(axis=0).T)
    return sums / np.maximum(1, np.array([[len(t)] for t in texts]))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the pooled probability of that language.

    Texts that are null or hold no letters get ``und`` and 0.0, as does every
    text when the model has learned no language. Columns of these names are replaced.
    """
    read_texts_in_small_batches(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        names, scores = [], []
        for start in range(0, len(texts), 256):
            part = [t.encode("utf-8", "surrogatepass") for t in texts.iloc[start : start + 256]]
            pooled = document_probabilities(model, part)
            best = pooled.argmax(axis=1)
            names += [model.languages[i] for i in best]
            scores += pooled[np.arange(len(part)), best].clip(0, 1).tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    others = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if not model.languages:
        return docs.select(*others, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select(F.struct(*others).alias("row"), has_letters.alias("letters"), label(F.when(has_letters, F.col("text")).otherwise("a")).alias("found"))
    return found.select(
        "row.*",
        F.when(F.col("letters"), F.col("found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
