"""What a registry file's path says about its rows, as column expressions.

Downloaded files live at ``<root>/<ROC year>S<quarter>/<city code>_lvr_land_<kind>.csv``:
the parent folder is the registration period (e.g. ``108S1``), the first
character of the file name the city code and the last one the file kind
(``A`` sales, ``B`` presales). Paths may use ``/`` or ``\\`` as separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(path: Column | str) -> Column:
    """The path with backslashes turned into slashes."""
    return F.translate(_col(path), "\\", "/")


def file_name(path: Column | str) -> Column:
    return F.substring_index(normalized(path), "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Name of the folder holding the file (the registration period for registry files)."""
    p = normalized(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def period(path: Column | str) -> Column:
    return parent_folder(path)


def period_year(path: Column | str) -> Column:
    """ROC year of the period folder (digits before 'S'), as INT."""
    y = F.substring_index(period(path), "S", 1)
    return F.when(y.rlike(r"^[0-9]+\z"), y.try_cast("int"))


def period_quarter(path: Column | str) -> Column:
    """Quarter of the period folder (digits after 'S'), as INT."""
    p = period(path)
    q = F.substring_index(p, "S", -1)
    return F.when((F.instr(p, "S") > 0) & q.rlike(r"^[0-9]+\z"), q.try_cast("int"))


def period_index(path: Column | str) -> Column:
    """Quarters since ROC year 0 (year * 4 + quarter), for ordering periods as numbers."""
    return period_year(path) * 4 + period_quarter(path)


def city_code(path: Column | str) -> Column:
    """The code before the first '_' of the file name."""
    return F.substring_index(file_name(path), "_", 1)


def stem(path: Column | str) -> Column:
    """File name up to its first '.'."""
    return F.substring_index(file_name(path), ".", 1)


def file_kind(path: Column | str) -> Column:
    """Last character of the file name before '.csv' (A sales, B presales)."""
    name = file_name(path)
    base = F.when(name.endswith(".csv"), name.substr(F.lit(1), F.length(name) - 4)).otherwise(name)
    return F.substring(base, -1, 1)


def source_tag(path: Column | str) -> Column:
    """Tag stamped on each row of a file: period with 'S' as '_', then first and last character of the name.

    ``103S1/A_lvr_land_A.csv`` gives ``103_1_A_A``.
    """
    s = stem(path)
    return F.concat_ws(
        "_", F.translate(parent_folder(path), "S", "_"), F.substring(s, 1, 1), F.substring(s, -1, 1)
    )


def tag_city_code(tag: Column | str) -> Column:
    """City code of a tag ``<year>_<quarter>_<code>_<kind>`` (its third field), null if absent."""
    return F.try_element_at(F.split(_col(tag), "_"), F.lit(3))


def batch_root(path: Column | str) -> Column:
    """First two path segments, e.g. ``landing/b000``."""
    p = normalized(path)
    return F.when(F.size(F.split(p, "/")) > 2, F.substring_index(p, "/", 2))


def rel_path(path: Column | str) -> Column:
    """The path below the batch root (``<period>/<name>``)."""
    p = normalized(path)
    root = batch_root(p)
    return F.when(root.isNotNull(), p.substr(F.length(root) + 2, F.length(p)))


def last_two_segments(path: Column | str) -> Column:
    """``<folder>/<name>`` of a path."""
    return F.substring_index(normalized(path), "/", -2)


def matches_listing_glob(path: Column | str) -> Column:
    """True when the path below the batch root is ``<folder>/<name>`` with name like ``*_lvr_land_*.csv``."""
    r = rel_path(path)
    return F.coalesce(r.rlike("^[^/]+/[^/]*_lvr_land_[^/]*\\.csv$"), F.lit(False))
