"""Republic of China (ROC) calendar dates, as column expressions.

Registry dates are written ``YYYMMDD`` in the ROC calendar, whose year 1 is
1912: everything before the last four characters is the year, the last four
are month and day. ``1010213`` is 2012-02-13, ``991231`` (and zero-padded
``0991231``) 2010-12-31. Month and day are copied unchecked, so ``1030230``
becomes ``2014-02-30``; :func:`is_real_date` tells whether such a text names a
real Gregorian day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROC_EPOCH_OFFSET = 1911


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roc_year_text(text: Column | str) -> Column:
    """The characters before the last four (empty when there are four or fewer)."""
    s = _col(text)
    return s.substr(F.lit(1), F.length(s) - 4)


def roc_year(text: Column | str) -> Column:
    """ROC year as DECIMAL(38,0): the part before the last four characters, ASCII digits only."""
    y = roc_year_text(text)
    return F.when(y.rlike(r"^[0-9]+\z"), y.try_cast("decimal(38,0)"))


def gregorian_year(text: Column | str) -> Column:
    """Gregorian year (ROC year + 1911) as BIGINT, null when the year part is unusable."""
    return F.try_add(roc_year(text), F.lit(ROC_EPOCH_OFFSET)).try_cast("bigint")


def roc_to_iso(text: Column | str, strict: bool = False) -> Column:
    """ISO-style ``YYYY-MM-DD`` text of a ROC date, month and day copied unchecked.

    Null, four characters or fewer, or a year part that is not all ASCII digits
    give null, or an error with ``strict=True``.
    """
    s = _col(text)
    y = roc_year_text(s)
    iso = F.concat(
        F.try_add(y.try_cast("decimal(38,0)"), F.lit(ROC_EPOCH_OFFSET)).try_cast("decimal(38,0)").cast("string"),
        F.lit("-"),
        F.substring(s, -4, 2),
        F.lit("-"),
        F.substring(s, -2, 2),
    )
    out = F.when(y.rlike(r"^[0-9]+\z"), iso)
    if strict:
        return F.coalesce(
            out, F.raise_error(F.concat(F.lit("undecodable ROC date: "), F.coalesce(s, F.lit("null")))).cast("string")
        )
    return out


def iso_to_date(iso: Column | str) -> Column:
    """DATE of an ISO ``YYYY-MM-DD`` text, null unless it names a real day (strict parsing)."""
    return F.try_to_date(_col(iso), "yyyy-MM-dd")


def is_real_date(iso: Column | str) -> Column:
    """True when an ISO ``YYYY-MM-DD`` text names a real Gregorian date; false otherwise, null included."""
    return iso_to_date(iso).isNotNull()


def roc_to_date(text: Column | str) -> Column:
    """DATE of a ROC date text, null unless it names a real day."""
    return iso_to_date(roc_to_iso(text))


def roc_month(text: Column | str) -> Column:
    """Month 1..12 of a ROC date (the two characters after the year), null when missing or out of range."""
    s = _col(text)
    m = F.substring(s, -4, 2)
    v = F.when(m.rlike(r"^[0-9]{2}\z") & (F.length(s) > 4), m.cast("int"))
    return F.when((v >= 1) & (v <= 12), v)
