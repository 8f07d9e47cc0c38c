"""Judging prices by other sales: comparable sales, and what noted circumstances do to a price.

Both jobs count each deal once, by its current row.

Comparables are searched over distinct floor areas, not over deals. Homes of one
market (city, district, building type) and one area have the same comparables,
and of the candidates of one area only the ``COMPARABLES`` smallest serial
numbers can be chosen. So a market with a large share of all deals comes down to
one short row per area, numbered in order, and the nearest candidates of an area
lie within as many places above and below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landreg.functions import city_code, digits_int, period_year
from landreg.operators.lookup import with_city
from landreg.operators.selection import group_medians
from landreg.operators.tower import use_is
from landreg.operators.upsert import current_rows
from landreg.tables import written

COMPARABLES = 5
REASON_SEPARATOR = "；"


def _priced(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Current rows with a unit price above 0, and their ``city``, ``year`` (ROC) and ``price``."""
    current = current_rows(rows).withColumns({"price": digits_int("unit_price_ntd_m2"), "year": period_year("file_path")})
    return with_city(current.where("price > 0"), cities, city_code("file_path"))


def _middle(values: Column) -> Column:
    """Median of a sorted array, null if it is empty."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def values_of_years(rows: DataFrame, *years: int) -> DataFrame:
    """``rows`` with nulls for what rows of other ROC years hold, except what decides whether they outrank a row of these years."""
    # Rows of different years differ in their file path, so the columns that rank after it decide nothing between them.
    deciding = {"serial_no", "total_price_ntd", "note", *rows.columns[: rows.columns.index("file_path") + 1]}
    marked = rows.withColumn("_asked", period_year("file_path").isin(*years))
    return marked.select(*(c if c in deciding else F.when(F.col("_asked"), F.col(c)).alias(c) for c in rows.columns))


def comparable_sales(rows: DataFrame, cities: DataFrame, year: int = 110) -> DataFrame:
    """``(serial_no, comparables, estimate)`` of every home sold in a ROC year.

    Comparables are the sales of the year before in the same city, district and
    building type (nulls equal) that are nearest in floor area, ties to the
    smaller serial number; the estimate is their median unit price.
    """
    area = F.when(F.col("building_area_m2").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("building_area_m2").try_cast("decimal(30,8)"))
    homes = _priced(values_of_years(rows, year - 1, year), cities).where(use_is(F.col("main_use"))).withColumn("area", area).where((F.col("area") > 0) & F.col("year").isin(year - 1, year))
    market = F.struct("city", "district", "building_type").alias("market")
    homes = written(homes.select("serial_no", market, "area", "price", "year"), "comparable-homes")
    sold = homes.where(F.col("year") == year)

    by_serial = Window.partitionBy("market", "area").orderBy("serial_no")
    chosen = homes.where(F.col("year") == year - 1).withColumn("n", F.row_number().over(by_serial)).where(F.col("n") <= COMPARABLES)
    offers = chosen.groupBy("market", "area").agg(F.collect_list(F.struct("serial_no", "price")).alias("offers"))
    areas = sold.select("market", "area").distinct().withColumn("asked", F.lit(True)).join(offers, ["market", "area"], "full")
    place = F.count("offers").over(Window.partitionBy("market").orderBy("area"))
    areas = written(areas.withColumn("place", place), "comparable-areas")

    around = F.explode(F.sequence(F.col("place") - COMPARABLES + 1, F.col("place") + COMPARABLES)).alias("place")
    offered = areas.where("offers is not null").select("market", "place", F.col("area").alias("offered_area"), F.explode("offers").alias("offer"))
    near = areas.where("asked").select("market", "area", around).join(offered, ["market", "place"])
    distance = F.struct(F.abs(F.col("area") - F.col("offered_area")).alias("distance"), "offer.serial_no", "offer.price")
    near = near.groupBy("market", "area").agg(F.slice(F.array_sort(F.collect_list(distance)), 1, COMPARABLES).alias("near"))
    return sold.join(near, ["market", "area"], "left").select(
        "serial_no",
        F.coalesce("near.serial_no", F.array().cast("array<string>")).alias("comparables"),
        _middle(F.array_sort("near.price")).alias("estimate"),
    )


def noted_reasons() -> Column:
    """The different reasons in a row's ``note``, none if it is null."""
    parts = F.transform(F.split(F.coalesce("note", F.lit("")), REASON_SEPARATOR), lambda part: F.trim(part))
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def special_trade_discount(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``(reason, n_deals, median_ratio)``: unit prices of deals noting a reason, against ordinary deals.

    The parts of a note are its reasons. A deal is compared with the median of the
    deals without a note in its city, district and ROC year, if there are any.
    """
    market = F.struct("city", "district", "year").alias("market")
    deals = written(_priced(rows, cities).select(market, "price", noted_reasons().alias("reasons")), "noted-deals")
    ordinary = group_medians(deals.where(F.size("reasons") == 0), "market", "price").select("market", F.col("median").alias("usual"))
    noted = deals.join(ordinary, "market").select(F.explode("reasons").alias("reason"), (F.col("price") / F.col("usual")).alias("ratio"))
    return group_medians(noted, "reason", "ratio").select("reason", F.col("n").alias("n_deals"), F.col("median").alias("median_ratio"))
