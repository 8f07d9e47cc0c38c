"""Text helpers for registry values: digit checks, CSV field splitting, counted units."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


@dataclass(frozen=True)
class CsvFormat:
    """The two characters that give a CSV line its structure."""

    separator: str = ","
    quote: str = '"'

    def field_pattern(self) -> str:
        """One field, starting at the line start or right after a separator.

        It holds characters other than separators, and quoted stretches that may hold
        them. A quote left open runs to the end of the line.
        """
        separator, quote = (rf"\x{{{ord(c):x}}}" for c in (self.separator, self.quote))
        return f"(?<=^|{separator})((?:[^{separator}{quote}]++|{quote}[^{quote}]*+(?:{quote}|$))*+)"


COMMAS = CsvFormat()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` mentions it.

    A column expression is copied into every place that mentions it, and Spark may
    put the expressions of earlier steps there too. A lambda's variable is neither.
    """
    return F.transform(F.array(value), use)[0]


def digits_int(text: Column | str, type_: str = "bigint") -> Column:
    """Integer of a non-empty string of ASCII digits, null for anything else."""
    s = _col(text)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast(type_))


def row_digest(columns: list[str]) -> Column:
    """A 256-bit digest of a row of texts; null differs from every text, and lengths keep neighbours apart."""
    marked = (F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns)
    return F.sha2(F.concat(*marked), 256)


def is_blank(text: Column | str) -> Column:
    """True for non-null values made only of white space (the empty string included)."""
    return _col(text).rlike(r"(?U)^\s*$")


def strip_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    s = _col(line)
    return F.when(s.endswith("\r"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def strip_bom(text: Column | str) -> Column:
    s = _col(text)
    return F.when(s.startswith(BOM), F.substring(s, 2, 1 << 30)).otherwise(s)


def raw_csv_fields(line: Column | str, form: CsvFormat = COMMAS) -> Column:
    """Fields of a CSV line split on separators outside quotes, still quoted."""
    s = _col(line)
    return F.when(s == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(s, F.lit(form.field_pattern()), 1))


def unquote_fields(fields: Column, quote: str = COMMAS.quote) -> Column:
    """Remove surrounding quotes, undouble inner quotes, and turn empty fields into null."""
    doubled, single = F.lit(quote * 2), F.lit(quote)

    def one(f: Column) -> Column:
        closed = (F.length(f) >= 2) & f.startswith(quote) & f.endswith(quote)
        inner = (
            F.when(closed, F.replace(f.substr(F.lit(2), F.length(f) - 2), doubled, single))
            .when(f.startswith(quote), F.replace(f.substr(F.lit(2), F.length(f)), doubled, single))
            .otherwise(f)
        )
        return F.when(inner != "", inner)

    return F.transform(fields, one)


def csv_fields(line: Column | str, form: CsvFormat = COMMAS) -> Column:
    """Unquoted field values of a CSV line (one trailing carriage return ignored)."""
    return unquote_fields(raw_csv_fields(strip_cr(line), form), form.quote)


def csv_field_count(line: Column | str) -> Column:
    return F.size(raw_csv_fields(strip_cr(line)))


def labelled_count(text: Column | str, label: str) -> Column:
    """ASCII-digit integer right after ``label`` in text such as ``土地1建物1車位0``; null if absent."""
    v = F.regexp_extract(_col(text), f"{label}([0-9]+)", 1)
    return F.when(v != "", v.try_cast("int"))
