"""Exact medians of groups of any size, found by counting.

A group's values are never gathered or sorted in one place. The range that holds the
middle value is cut into ``BINS`` parts, the values in each part are counted, and the
part with the middle value is the next range, until it holds a single value. Each
round is one aggregation over the counts of distinct values, for all groups at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landreg.functions import digits_int
from landreg.operators.reports import distinct_rows, with_file_city
from landreg.tables import written

BINS = 1024


def group_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, n, median)`` per value of the column ``group``; of an even number, the mean of the middle two.

    Null and NaN values don't count, and groups without others are left out. A
    struct as ``group`` may hold nulls, which are equal.
    """
    number = F.col(value).cast("double")
    counts = rows.where(number.isNotNull() & ~F.isnan(number)).groupBy(F.col(group).alias("group"), number.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = written(counts, "median-counts")
    totals = written(counts.groupBy("group").agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")), "median-totals")
    # ``place`` is that of the lower middle value within the range from ``low`` to ``high``.
    ranges = totals.select("group", F.ceil(F.col("n") / 2).alias("place"), "low", "high")
    while not (wide := ranges.where("low < high")).isEmpty():
        part = F.least(F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * BINS), F.lit(BINS - 1)).alias("part")
        inside = counts.join(wide, "group").where("value between low and high")
        parts = inside.groupBy("group", "place", part).agg(F.sum("n").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        before = F.sum("n").over(Window.partitionBy("group").orderBy("part")) - F.col("n")
        holding = parts.withColumn("before", before).where("before < place and place <= before + n")
        narrower = holding.select("group", (F.col("place") - F.col("before")).alias("place"), "low", "high")
        ranges = written(ranges.where("low = high").union(narrower), "median-ranges")
    lower = ranges.select("group", F.col("low").alias("lower"))
    around = counts.join(lower, "group").groupBy("group", "lower").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("value") <= F.col("lower"), F.col("n"))).alias("until"),
        F.min(F.when(F.col("value") > F.col("lower"), F.col("value"))).alias("next"),
    )
    upper = F.when(F.col("until") * 2 > F.col("n"), F.col("lower")).otherwise(F.col("next"))
    return around.select(F.col("group").alias(group), "n", ((F.col("lower") + upper) / 2).alias("median"))


def exact_group_medians(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Median unit and total prices of the whole market, of each city and of each building type in a city.

    Each distinct row with both prices above 0 counts once at each ``level`` (market,
    city or type). Columns that a level doesn't use are null.
    """
    prices = {"unit": digits_int("unit_price_ntd_m2"), "total": digits_int("total_price_ntd")}
    priced = rows.where((prices["unit"] > 0) & (prices["total"] > 0))
    deals = with_file_city(distinct_rows(priced, "file_path", "building_type", "unit_price_ntd_m2", "total_price_ntd"), cities)

    def level(name: str, *used: str):
        unused = F.lit(None).cast("string")
        return F.struct(F.lit(name).alias("level"), *((F.col(c) if c in used else unused).alias(c) for c in ("city", "building_type")))

    levels = F.explode(F.array(level("market"), level("city", "city"), level("type", "city", "building_type"))).alias("of")
    measures = F.array(*(F.struct(F.lit(name).alias("measure"), price.alias("price")) for name, price in prices.items()))
    values = deals.select(levels, measures.alias("prices")).select("of", F.inline("prices"))
    medians = group_medians(values.select(F.struct("of", "measure").alias("group"), "price"), "group", "price")
    by_level = medians.groupBy("group.of").agg(
        F.max("n").alias("n"), *(F.max(F.when(F.col("group.measure") == name, F.col("median"))).alias(f"median_{name}_price") for name in prices)
    )
    return by_level.select("of.*", "n", "median_unit_price", "median_total_price")
