"""Floor-count text to integer, as column expressions.

Registry files write the number of floors of a building as Chinese numerals
followed by 層 ("floor"), as Arabic or full-width digits, or as free text such
as 不詳 ("unknown"). The decoding rule, applied in order:

1. null means a one-storey building and gives 1;
2. every 層 and 零 is removed (white space is kept);
3. if only digits remain (ASCII or full-width, at least one), they are the number;
4. otherwise the result starts at 0 and adds
   - 100 times the digit just before the first 百 (hundred); when 百 occurs with
     no digit before it the text is invalid,
   - 10 times the digit just before the first 十 (ten), or 10 if there is none,
   - the value of the last character if it is a digit.

So 二十一層 gives 21, 一百零一層 101, 地下三層 3 and free text 0.
Everything is built from built-in functions, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Chinese digits one to nine, in value order.
CHINESE_DIGITS = "一二三四五六七八九"
# Full-width digits zero to nine and their ASCII counterparts.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digit_value(ch: Column) -> Column:
    """Value 1..9 of a one-character Chinese digit, 0 for anything else."""
    return F.when(F.length(ch) == 1, F.instr(F.lit(CHINESE_DIGITS), ch)).otherwise(F.lit(0))


def _stripped(text: Column) -> Column:
    return F.translate(text, "層零", "")


def _digits_only(s: Column) -> Column:
    return s.rlike(rf"^[0-9{FULL_WIDTH_DIGITS}]+\z")


def _digit_before_first(s: Column, mark: str) -> tuple[Column, Column]:
    """Whether ``mark`` occurs in ``s``, and the value of the digit just before its first occurrence (0 if none)."""
    parts = F.split(s, mark, 2)
    return F.size(parts) > 1, digit_value(F.substring(F.element_at(parts, 1), -1, 1))


def floors_valid(text: Column | str) -> Column:
    """False when 百 occurs without a digit before it; true otherwise (null text included)."""
    s = _stripped(_col(text))
    has_h, hd = _digit_before_first(s, "百")
    bad = has_h & (hd == 0) & ~_digits_only(s)
    return F.coalesce(~bad, F.lit(True))


def parse_floors(text: Column | str, strict: bool = False) -> Column:
    """Integer floor count of a total-floors text, null when the 百 rule fails.

    With ``strict=True`` an invalid text raises an error instead of giving null.
    """
    raw = _col(text)
    s = _stripped(raw)
    numeric = F.translate(s, FULL_WIDTH_DIGITS, ASCII_DIGITS).try_cast("int")
    has_h, hd = _digit_before_first(s, "百")
    has_t, td = _digit_before_first(s, "十")
    composed = (
        F.when(has_h, hd * 100).otherwise(F.lit(0))
        + F.when(has_t, F.greatest(td, F.lit(1)) * 10).otherwise(F.lit(0))
        + digit_value(F.substring(s, -1, 1))
    )
    bad_value = (
        F.raise_error(F.concat(F.lit("undecodable floor count: "), raw)).cast("int") if strict else F.lit(None).cast("int")
    )
    return (
        F.when(raw.isNull(), F.lit(1))
        .when(_digits_only(s), numeric)
        .when(has_h & (hd == 0), bad_value)
        .otherwise(composed)
        .cast("int")
    )
