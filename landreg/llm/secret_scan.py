"""Secrets in texts, found with built-in Spark functions only.

Three kinds are known by their form: ``assign`` (a value of six or more
characters given to a password, secret, token or API key), ``access`` (access
key ids of 20 or more characters beginning with AKIA) and ``hex`` (24 or more
lower-case hexadecimal digits). These are always reported.

A fourth, ``random``, is any long token that looks drawn at random. The smallest
alphabet that holds the token (hexadecimal, base32, alphanumeric or base64) is
taken as its encoding, and three tests look at its symbols: chi-squared for an
even use of the alphabet, the number of runs in its upper and lower half, and
the correlation of neighbouring symbols. The sum of their squared deviations is
small for random tokens.

Short words pass such tests by luck. So each token gets a bound on the
probability that ordinary writing looks as random: how likely ordinary writing
is to produce the token, by its letters and by its changes between lower case,
upper case, digits and signs, over how likely a random draw from the token's
alphabet is, times a weight from the three tests. The weight falls as the
deviation grows and is 1 on average over random tokens, which keeps the bound
valid; a token that the tests reject outright has weight 0. These probabilities
are held to a false-discovery rate over the whole corpus, by Benjamini and
Hochberg within each class of lengths: of the tokens reported, at most that share
is expected to be ordinary writing.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landreg.tables import written

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "random")

FALSE_DISCOVERIES = 0.01
#: Chi-squared with three degrees of freedom at 0.1 %: above it a token isn't random.
NOT_RANDOM = 16.27
#: How fast the weight of the three tests falls with their squared deviation.
TEST_WEIGHT = 0.25
#: Shortest tokens of the length classes within which false discoveries are counted.
LENGTH_CLASSES = (20, 32, 64)
#: Matches whose positions are summed at a time.
STRETCH = 256

_ALPHABETS = {
    "^[0-9a-f]+$": string.digits + "abcdef",
    "^[0-9A-F]+$": string.digits + "ABCDEF",
    "^[A-Z2-7]+$": string.ascii_uppercase + "234567",
    "^[A-Za-z0-9]+$": string.ascii_letters + string.digits,
    "^[A-Za-z0-9+/]+$": string.ascii_letters + string.digits + "+/",
    "": string.ascii_letters + string.digits + "-_+/",
}
#: How often ordinary writing uses each letter, in thousandths, over several European languages.
_LETTERS = dict(zip(string.ascii_lowercase, (85, 16, 32, 45, 145, 15, 18, 35, 72, 4, 8, 45, 27, 75, 60, 24, 6, 65, 70, 70, 45, 13, 11, 3, 9, 5)))
_SIGNS = "-_+/"
_SYMBOLS = string.ascii_lowercase + string.ascii_uppercase + string.digits + _SIGNS
_SYMBOL_KINDS = "0" * 26 + "1" * 26 + "2" * 10 + "3" * 4
#: Chance of each kind of character (lower case, upper case, digit, sign) after each kind; a token begins as after a sign.
_NEXT_KIND = ((0.84, 0.04, 0.03, 0.09), (0.25, 0.65, 0.04, 0.06), (0.07, 0.06, 0.72, 0.15), (0.55, 0.2, 0.2, 0.05))
_SYMBOL_BITS = [-math.log2(_LETTERS[c.lower()] / sum(_LETTERS.values()) if c.isalpha() else 0.1 if c.isdigit() else 0.25) for c in _SYMBOLS]
_KIND_BITS = [-math.log2(chance) for row in _NEXT_KIND for chance in row]
_PLACE = "struct<start:int,found:string>"


def _placed(found: Column, between: Column) -> Column:
    """``(start, found)`` of each match, from the matches and the pieces of text between them.

    Adding to an array copies it, so positions are gathered in stretches.
    """
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_PLACE}>").alias("placed"))

    def match(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(between, i))
        text = F.get(found, i)
        spot = F.struct(start.alias("start"), text.alias("found"))
        return F.struct((start + F.length(text)).alias("at"), F.concat(state["placed"], F.array(spot)).alias("placed"))

    def stretch(state: Column, i: Column) -> Column:
        last = F.least(i * STRETCH + STRETCH, F.size(found)) - 1
        begin = F.struct(state["at"].alias("at"), F.array().cast(f"array<{_PLACE}>").alias("placed"))
        inner = F.aggregate(F.sequence(i * STRETCH, last), begin, match)
        return F.struct(inner["at"].alias("at"), F.concat(state["placed"], inner["placed"]).alias("placed"))

    stretches = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / STRETCH).cast("int"))
    return F.when(F.size(found) > 0, F.aggregate(stretches, empty, stretch)["placed"]).otherwise(F.array().cast(f"array<{_PLACE}>"))


def _spans(placed: Column, order: int) -> Column:
    """Matches as spans, sortable by start and then kind."""

    def span(m: Column) -> Column:
        return F.struct(
            m["start"].alias("start"),
            F.lit(order).alias("order"),
            F.lit(KINDS[order]).alias("kind"),
            (m["start"] + F.length(m["found"])).alias("end"),
        )

    return F.transform(placed, span)


def _alphabet(token: Column) -> Column:
    """The smallest known alphabet that holds the token."""
    found = F
    for pattern, alphabet in _ALPHABETS.items():
        found = found.when(token.rlike(pattern), F.lit(alphabet))
    return found


def _ordinary_bits(token: Column) -> Column:
    """Minus the binary logarithm of the chance that ordinary writing produces the token."""
    symbols = F.aggregate(F.split(token, ""), F.lit(0.0), lambda s, c: s + F.get(F.lit(_SYMBOL_BITS), F.instr(F.lit(_SYMBOLS), c) - 1))
    kinds = F.split(F.translate(token, _SYMBOLS, _SYMBOL_KINDS), "")
    start = F.struct(F.lit(0.0).alias("bits"), F.lit(3).alias("kind"))

    def step(state: Column, kind: Column) -> Column:
        kind = kind.cast("int")
        return F.struct((state["bits"] + F.get(F.lit(_KIND_BITS), state["kind"] * 4 + kind)).alias("bits"), kind.alias("kind"))

    return symbols + F.aggregate(kinds, start, step)["bits"]


def _statistics(tokens: DataFrame) -> DataFrame:
    """Test results of rows with a ``token``: ``deviation`` from randomness and ``ordinary``, the chance that ordinary writing looks as random."""
    n, base, values = F.col("n").cast("double"), F.length("alphabet").cast("double"), F.col("values")
    rows = tokens.select("*", F.length("token").alias("n"), _alphabet(F.col("token")).alias("alphabet"))
    rows = rows.withColumn("values", F.transform(F.split("token", ""), lambda c: F.instr(F.col("alphabet"), c) - 1))
    squares = F.aggregate(F.array_distinct(values), F.lit(0.0), lambda s, v: s + F.pow(F.size(F.filter(values, lambda x: x == v)), F.lit(2)))
    mean = F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / n
    rows = rows.withColumns({"chi": squares * base / n - n, "mean": mean, "high": F.aggregate(values, F.lit(0.0), lambda s, v: s + (v * 2 >= base).cast("int"))})
    pairs = F.arrays_zip(F.slice(values, 1, F.col("n") - 1).alias("a"), F.slice(values, 2, F.col("n") - 1).alias("b"))
    centre = F.col("mean")
    rows = rows.withColumns(
        {
            "changes": F.aggregate(pairs, F.lit(1.0), lambda s, p: s + ((p["a"] * 2 >= base) != (p["b"] * 2 >= base)).cast("int")),
            "together": F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - centre) * (p["b"] - centre)),
            "spread": F.aggregate(values, F.lit(0.0), lambda s, v: s + (v - centre) * (v - centre)),
        }
    )
    even = (F.col("chi") - (base - 1)) / F.sqrt(2 * (base - 1) * (n - 1) / n)
    both = 2 * F.col("high") * (n - F.col("high"))
    runs = F.when((both > n), (F.col("changes") - both / n - 1) / F.sqrt(both * (both - n) / (n * n * (n - 1)))).otherwise(F.sqrt(n))
    serial = F.when(F.col("spread") > 0, (F.col("together") / F.col("spread") + 1 / n) * F.sqrt(n)).otherwise(F.sqrt(n))
    deviation = even * even + runs * runs + serial * serial
    # Over random tokens the deviation is close to chi-squared with three degrees of freedom, and exp(-w * deviation) averages (1 + 2w) ** -1.5.
    test_bits = TEST_WEIGHT * deviation / math.log(2) - 1.5 * math.log2(1 + 2 * TEST_WEIGHT)
    random_bits = n * F.log2(base) + math.log2(len(_ALPHABETS)) + test_bits
    chance = F.pow(F.lit(2.0), F.least(random_bits - _ordinary_bits(F.col("token")), F.lit(0.0)))
    rows = rows.select(*tokens.columns, deviation.alias("deviation"), chance.alias("chance"))
    return rows.select(*tokens.columns, "deviation", F.when(F.col("deviation") <= NOT_RANDOM, F.col("chance")).otherwise(1.0).alias("ordinary"))


def _length_class(length: Column) -> Column:
    classes = F.lit(LENGTH_CLASSES[0])
    for shortest in LENGTH_CLASSES[1:]:
        classes = F.when(length >= shortest, F.lit(shortest)).otherwise(classes)
    return classes


def _discoveries(tested: DataFrame) -> DataFrame:
    """The tokens that stay below the false-discovery rate of their length class.

    Chances are counted in steps of a tenth of a power of ten, so the corpus comes
    down to a few hundred counts per class.
    """
    step = F.least(F.floor(-10 * F.log10(F.greatest("ordinary", F.lit(1e-40)))), F.lit(400)).alias("step")
    stepped = tested.select("*", step, _length_class(F.length("token")).alias("length_class"))
    counts = stepped.groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("n"))
    least = Window.partitionBy("length_class").orderBy(F.col("step").desc())
    total = F.sum("n").over(Window.partitionBy("length_class"))
    holds = total * F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_DISCOVERIES * F.sum("n").over(least)
    limits = counts.select("length_class", "step", holds.alias("holds")).where("holds").groupBy("length_class").agg(F.min("step").alias("limit"))
    return stepped.join(limits, "length_class").where((F.col("step") >= F.col("limit")) & (F.col("deviation") <= NOT_RANDOM))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` per row of ``docs``; spans are (start, order, kind, end), by start, then kind.

    Positions count code points from 0, ends exclusive. A null text has no
    spans. A random token inside a span of another kind isn't repeated. Rows
    that repeat an id keep their own spans.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, TOKEN)))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()))
    between = {f"{k}_between": F.when(F.size(k) > 0, F.split("text", p, -1)) for k, p in patterns.items()}
    rows = rows.select("doc_id", *patterns, *(c.alias(k) for k, c in between.items()))
    placed = rows.select("doc_id", *(_placed(F.col(k), F.col(f"{k}_between")).alias(k) for k in patterns))
    long_enough = F.filter("assign", lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 6)
    known = F.array_sort(F.concat(_spans(long_enough, 0), _spans(F.col("access"), 1), _spans(F.col("hex"), 2)))
    found = placed.select("doc_id", known.alias("known"), F.col("random").alias("tokens"))
    fresh = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] <= t["start"]) & (k["end"] >= t["start"] + F.length(t["found"]))))
    found = written(found.select("doc_id", "known", fresh.alias("tokens"), F.monotonically_increasing_id().alias("row")), "secrets-found")

    tokens = found.select("row", F.explode("tokens").alias("t")).select("row", F.col("t.start").alias("start"), F.col("t.found").alias("token"))
    tested = written(_statistics(tokens), "secrets-tested")
    more = _discoveries(tested).groupBy("row").agg(F.collect_list(F.struct("start", F.col("token").alias("found"))).alias("random"))
    none = F.array().cast(f"array<{_PLACE}>")
    joined = found.join(more, "row", "left").select("doc_id", "known", F.coalesce("random", none).alias("random"))
    return joined.select("doc_id", F.array_sort(F.concat("known", _spans(F.col("random"), 3))).alias("spans"))
