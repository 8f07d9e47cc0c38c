"""Publishing deal prices without exact addresses.

A deal is published under its road if enough deals of its city and year share the
road, else under its district if enough of the remaining ones share that, and else not
at all. So every published combination of city, year and place stands for at least
``LEAST_DEALS`` deals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code, period_year
from landreg.operators.lookup import with_city
from landreg.operators.upsert import current_rows
from landreg.tables import written

LEAST_DEALS = 5
RELEASE_COLUMNS = ["city", "year", "level", "place", "total_price_ntd", "unit_price_ntd_m2"]


class IdentifiableDeals(Exception):
    """A written release holds a combination of too few deals."""


def _common(deals: DataFrame, place: str) -> DataFrame:
    """``deals`` with ``common``: whether ``LEAST_DEALS`` of them share city, year and ``place`` (nulls equal).

    Deals are counted before they are joined, so a place with very many deals is one row.
    """
    keys = ["city", "year", place]
    counts = deals.groupBy(*keys).count().where(F.col("count") >= LEAST_DEALS)
    groups = counts.select(*(F.col(k).alias(f"group_{k}") for k in keys), F.lit(True).alias("found"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys))
    return deals.join(groups, same, "left").select(*deals.columns, F.coalesce("found", F.lit(False)).alias("common"))


def with_place(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Each deal's current row with its ``level`` (road, district or withheld) and ``place``.

    The road is what an address says before its first digit. A withheld deal has no place.
    """
    road = F.regexp_extract("address", "^([^0-9]+)[0-9]", 1)
    current = current_rows(rows).select(
        city_code("file_path").alias("code"), period_year("file_path").alias("year"), F.when(road != "", road).alias("road"), "district", *RELEASE_COLUMNS[4:]
    )
    deals = written(with_city(current, cities, F.col("code")).drop("code"), "release-deals")
    by_road = written(_common(deals.where("road is not null"), "road").unionByName(deals.where("road is null").withColumn("common", F.lit(False))), "release-roads")
    by_district = _common(by_road.where("not common").drop("common"), "district")
    on_roads = by_road.where("common").select("city", "year", F.lit("road").alias("level"), F.col("road").alias("place"), *RELEASE_COLUMNS[4:])
    level = F.when(F.col("common"), "district").otherwise("withheld").alias("level")
    return on_roads.union(by_district.select("city", "year", level, F.when(F.col("common"), F.col("district")), *RELEASE_COLUMNS[4:]))


def publish_release(rows: DataFrame, cities: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the release to ``<path>/release`` and its deals per level to ``<path>/report``, and return both as read back.

    The written release is checked before the report is made: a combination of too few
    deals raises ``IdentifiableDeals``.
    """
    spark = rows.sparkSession
    placed = written(with_place(rows, cities), "release-places")
    placed.where("level != 'withheld'").select(RELEASE_COLUMNS).write.parquet(f"{path}/release")
    release = spark.read.parquet(f"{path}/release")
    rare = release.groupBy("city", "year", "level", "place").count().where(F.col("count") < LEAST_DEALS).first()
    if rare is not None:
        raise IdentifiableDeals(f"{rare['count']} deals in {rare['city']}, {rare['year']}, {rare['place']}")
    placed.groupBy("level").agg(F.count(F.lit(1)).alias("n_deals")).write.parquet(f"{path}/report")
    return release, spark.read.parquet(f"{path}/report")
