"""Personal data in texts: patterns propose, checks confirm, nearby words adjust the score.

Kinds found by form and check alone, which always stand once confirmed:

- ``email``: an address with a dotted domain.
- ``ip``: four dotted numbers of at most 255.
- ``card``: 13 to 19 digits, single spaces or hyphens between them, passing Luhn.
- ``phone``: an international number of 9 to 15 digits.

Kinds that ordinary numbers can imitate, which need a score of ``THRESHOLD``:

- ``iban``: an account number, as long as its country prescribes, whose remainder modulo 97 is 1.
- ``national_id``: nine digits as 3-2-4 with no impossible group.

A span's score starts at its kind's base. Words that name the kind within
``CONTEXT`` characters on either side raise it; words that name another sort of
number (orders, versions, part numbers) lower it. Patterns are written so that
a long run of digits or letters is read once, not once per starting point.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from landreg.llm.cells import read_texts_in_small_batches

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
CONTEXT = 40
THRESHOLD = 0.5
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
CONFIRMED_BY_CHECK = frozenset(("email", "ip", "card", "phone"))
SUPPORTING = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social security", "national id", "taxpayer"),
}
OPPOSING = ("order no", "version", "part no", "invoice", "isbn", "serial")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"\b([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
#: Characters of an account number by country; other countries' numbers may have any length that passes the check.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_LENGTHS = {country: (n,) for n, countries in _IBAN_COUNTRIES.items() for country in countries.split()}
_ANY_IBAN_LENGTH = tuple(range(34, 14, -1))
_IBAN_OF_LENGTH = {n: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}\b" if n % 4 else r"\b")) for n in _ANY_IBAN_LENGTH}
_SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("score", DoubleType())
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORDS = {k: re.compile(r"\b(?:" + "|".join(v) + r")", re.IGNORECASE) for k, v in SUPPORTING.items()}
_OTHER_WORDS = re.compile(r"\b(?:" + "|".join(OPPOSING) + r")", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit is right: every second digit from the right counts double, less 9 above 9."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1."""
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each domain with the unbroken run of address characters before it, back to the last address found."""
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = start = domain.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free


def _ibans(text: str) -> list[tuple[int, int]]:
    """Each account number cut to its own length, whatever upper-case words or numbers stand around it.

    Countries of known length go first, so that a chance match of other letters can't hide their numbers.
    """
    found, taken = [], set()
    for _, start, country in sorted((m[1] not in _IBAN_LENGTHS, m.start(), m[1]) for m in _IBAN_START.finditer(text)):
        for length in _IBAN_LENGTHS.get(country, _ANY_IBAN_LENGTH):
            account = _IBAN_OF_LENGTH[length].match(text, start)
            if account and taken.isdisjoint(range(*account.span())) and mod97(account[0]):
                found.append(account.span())
                taken.update(range(*account.span()))
                break
    return sorted(found)


def _found(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *span) for span in _ibans(text))
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` in code points, by kind in the order of ``KINDS``, then by start."""
    spans = []
    for kind, start, end in _found(text or ""):
        score = BASE_SCORE[kind]
        near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        if _WORDS[kind].search(near):
            score += 0.3
        if _OTHER_WORDS.search(near):
            score -= 0.3
        if kind in CONFIRMED_BY_CHECK or score >= THRESHOLD:
            spans.append((kind, start, end, round(min(max(score, 0.0), 1.0), 2)))
    return spans


def redacted(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span, overlapping ones as one, replaced by the kind that starts it, as ``[EMAIL]``."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


@F.pandas_udf(ArrayType(_SPAN))
def _spans(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end", "score")
    return pd.Series([[dict(zip(names, span)) for span in find_spans(text)] for text in texts], dtype=object)


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else redacted(text, find_spans(text)))


def with_personal_data(docs: DataFrame, name: str = "spans") -> DataFrame:
    """``docs`` with the spans of personal data in ``text`` as an array; empty for null. A column of that name is replaced."""
    read_texts_in_small_batches(docs.sparkSession)
    return docs.withColumn(name, _spans("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by placeholders and ``n_chars``, where present, recounted."""
    read_texts_in_small_batches(docs.sparkSession)
    clean = docs.withColumn("text", _redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
