"""The tower query: residential deals in residential towers of at least 13 floors.

Over all registry rows, keep deals whose main use is exactly 住家用
(residential), whose building type starts with 住宅大樓 (residential tower) and
whose decoded floor count is at least 13; decode city and date; keep the
distinct (city, date, type, district) rows; order them by city and date, both
descending, then type and district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code, floors_valid, parse_floors, roc_to_iso
from landreg.operators.lookup import with_city, with_position

RESIDENTIAL_USE = "住家用"
TOWER_PREFIX = "住宅大樓"
MIN_TOWER_FLOORS = 13

FLAT_COLUMNS = ["city", "date", "type", "district"]


def use_is(col: Column, value: str = RESIDENTIAL_USE) -> Column:
    """Exact equality on main use; nulls fail."""
    return col == F.lit(value)


def type_starts(col: Column, prefix: str = TOWER_PREFIX) -> Column:
    """Prefix match on building type; nulls fail."""
    return col.startswith(prefix)


def floors_at_least(col: Column, n: int = MIN_TOWER_FLOORS) -> Column:
    """Decoded floor count at least ``n`` (inclusive); undecodable counts fail."""
    return parse_floors(col) >= n


def tower_filter(
    use: Column | None = None,
    building_type: Column | None = None,
    total_floors: Column | None = None,
    *,
    residential_use: str = RESIDENTIAL_USE,
    prefix: str = TOWER_PREFIX,
    min_floors: int = MIN_TOWER_FLOORS,
) -> Column:
    """The three tower conditions together, over the given columns (registry names by default)."""
    use = F.col("main_use") if use is None else use
    building_type = F.col("building_type") if building_type is None else building_type
    total_floors = F.col("total_floors") if total_floors is None else total_floors
    return use_is(use, residential_use) & type_starts(building_type, prefix) & floors_at_least(total_floors, min_floors)


def filter_deals(df: DataFrame, **kwargs) -> DataFrame:
    """Registry rows (``main_use``, ``building_type``, ``total_floors``) passing the tower filter."""
    return df.where(tower_filter(**kwargs))


def project_deals(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Decode to the flat result's four columns: city from the file path, ISO date, type, district."""
    coded = df.select(
        city_code("file_path").alias("_city_code"),
        roc_to_iso("roc_date").alias("date"),
        F.col("building_type").alias("type"),
        F.col("district"),
    )
    return with_city(coded, cities, F.col("_city_code")).select(*FLAT_COLUMNS)


def tower_rows(rows: DataFrame, cities: DataFrame, **kwargs) -> DataFrame:
    """(city, date, type, district) of every tower deal, repeats kept."""
    needed = rows.select("file_path", "roc_date", "total_floors", "building_type", "district", "main_use")
    return project_deals(filter_deals(needed, **kwargs), cities)


def distinct_tower_rows(rows: DataFrame, cities: DataFrame, **kwargs) -> DataFrame:
    """Distinct (city, date, type, district) of tower deals, unordered.

    Only the five needed columns are read, the use and type conditions reach the
    Parquet scan, and the distinct is a partial-then-final hash aggregate.
    """
    return tower_rows(rows, cities, **kwargs).distinct()


def undecodable_deals(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``(file_path, bad_floors, bad_dates, bad_cities)``: per file the tower candidates with values that can't be decoded.

    The tower query turns such values into null. Floor counts matter for all homes in
    residential towers; dates and cities only for those that are high enough, and one
    row can lack both. Files without faults are left out.
    """
    homes = rows.where(use_is(F.col("main_use")) & type_starts(F.col("building_type")))
    high = F.coalesce(floors_at_least(F.col("total_floors")), F.lit(False))
    known = with_city(homes.select("file_path", "roc_date", "total_floors"), cities, city_code("file_path"))
    counts = {
        "bad_floors": ~floors_valid("total_floors"),
        "bad_dates": high & roc_to_iso("roc_date").isNull(),
        "bad_cities": high & F.col("city").isNull(),
    }
    found = known.groupBy("file_path").agg(*(F.count_if(fault).alias(name) for name, fault in counts.items()))
    return found.where("bad_floors + bad_dates + bad_cities > 0")


class UndecodableDeals(ValueError):
    """A strict run met values that it can't decode."""


def require_decodable(rows: DataFrame, cities: DataFrame) -> None:
    """Raise ``UndecodableDeals``, naming a file and its faults, if any tower candidate can't be decoded."""
    worst = undecodable_deals(rows, cities).orderBy("file_path").first()
    if worst is not None:
        faults = ((worst.bad_floors, "floor counts"), (worst.bad_dates, "dates"), (worst.bad_cities, "city codes"))
        raise UndecodableDeals(f"{worst.file_path}: " + ", ".join(f"{n} undecodable {what}" for n, what in faults if n))


def tower_order() -> list[Column]:
    """City and date descending with nulls last, then type and district ascending with nulls first."""
    return [
        F.col("city").desc_nulls_last(),
        F.col("date").desc_nulls_last(),
        F.col("type").asc_nulls_first(),
        F.col("district").asc_nulls_first(),
    ]


def sort_deals(flat: DataFrame) -> DataFrame:
    """The flat result with its 1-based position ``pos`` in tower order."""
    return with_position(flat, tower_order()).select("pos", *FLAT_COLUMNS)


def tower_deals(rows: DataFrame, cities: DataFrame, **kwargs) -> DataFrame:
    """The tower query end to end: filter, decode, distinct, position."""
    return sort_deals(distinct_tower_rows(rows, cities, **kwargs))
