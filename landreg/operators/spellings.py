"""Street addresses that are probably one address in two spellings.

Two addresses of a district are alike when they hold the same numbers and most of
their pairs of adjacent characters. Comparing every address with every other isn't
needed: sets that share at least ``ALIKE`` of their union also share one of the few
rarest pairs of each, so only addresses with such a pair in common are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code
from landreg.operators.lookup import with_city
from landreg.tables import written

#: Least share of the character pairs of both addresses that occur in both, in percent.
ALIKE = 75
NUMBER_SIGN = "號"


def adjacent_pairs(text: Column) -> Column:
    """The different pairs of adjacent characters of a text."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2))))


def address_spellings(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``(city, district, address_a, address_b, similarity)``, once for each pair of different street addresses that are alike.

    A street address ends with its first number sign. Addresses without one, and rows
    without a district, are left out; white space around a district doesn't count.
    """
    street = F.concat(F.substring_index("address", NUMBER_SIGN, 1), F.lit(NUMBER_SIGN)).alias("address")
    named = with_city(rows.where(F.contains("address", F.lit(NUMBER_SIGN)) & F.col("district").isNotNull()), cities, city_code("file_path"))
    place = F.struct("city", F.regexp_replace("district", r"(?U)^\s+|\s+$", "").alias("district")).alias("place")
    streets = named.select(place, street).distinct().where(F.length("address") > 1)
    numbers = F.array_join(F.regexp_extract_all("address", F.lit("[0-9]+"), F.lit(0)), ",").alias("numbers")
    sets = written(streets.select("place", "address", numbers, adjacent_pairs(F.col("address")).alias("pairs")), "spelling-sets")

    each = sets.select("place", "numbers", "address", F.explode("pairs").alias("pair"))
    frequency = each.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    rarest_first = F.array_sort(F.collect_list(F.struct("n", "pair")))
    ordered = each.join(frequency, "pair").groupBy("place", "numbers", "address").agg(rarest_first["pair"].alias("pairs"))
    size = F.size("pairs")
    looked_up = F.slice("pairs", F.lit(1), size - F.ceil(size * ALIKE / 100).cast("int") + 1)
    keyed = written(ordered.select("place", "numbers", "address", "pairs", F.explode(looked_up).alias("pair")), "spelling-keys")

    a, b = (keyed.select("place", "numbers", "pair", F.col("address").alias(f"address_{x}"), F.col("pairs").alias(f"pairs_{x}")) for x in "ab")
    met = a.join(b, ["place", "numbers", "pair"]).where("address_a < address_b")
    common = F.size(F.array_intersect("pairs_a", "pairs_b"))
    either = F.size("pairs_a") + F.size("pairs_b") - common
    alike = met.withColumns({"common": common, "either": either}).where(F.col("common") * 100 >= F.col("either") * ALIKE)
    return alike.select("place.*", "address_a", "address_b", (F.col("common") / F.col("either")).alias("similarity")).distinct()
