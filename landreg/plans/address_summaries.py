"""How many different addresses were traded in any span of quarters, from stored summaries.

Every city and quarter has a summary of a few kilobytes (a HyperLogLog sketch) in a
table partitioned by quarter, so a new or corrected quarter touches no other. The
summary of a span is the union of its quarters'. As a quarter may go into a union
twice without changing it, two overlapping runs whose length is a power of two cover
any span: those runs are worked out once, each from two half as long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landreg.functions.paths import parent_folder, period_index
from landreg.operators.reports import with_file_city
from landreg.tables import written

#: Two to this power are the cells of a summary; estimates are off by 0.8 % on average.
CELLS = 14
_STORED = "city string, place_in_time int, addresses binary, period string"


def store_summaries(rows: DataFrame, cities: DataFrame, path: str) -> None:
    """Write the summaries of the quarters in ``rows``, which replace stored ones of the same quarters."""
    quarters = with_file_city(rows.select("file_path", "address"), cities).groupBy("city", parent_folder("file_path").alias("period"))
    summaries = quarters.agg(F.min(period_index("file_path")).cast("int").alias("place_in_time"), F.hll_sketch_agg("address", CELLS).alias("addresses"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)


def addresses_by_span(spark: SparkSession, path: str) -> DataFrame:
    """``(city, first_period, last_period, n_addresses)`` for every span between two stored quarters of a city."""
    stored = spark.read.schema(_STORED).parquet(path)
    in_time = Window.partitionBy("city").orderBy("place_in_time", "period")
    quarters = written(stored.select(F.struct("city").alias("of"), "period", F.row_number().over(in_time).alias("place"), "addresses"), "summary-quarters")

    def both(a: str, b: str):
        return F.hll_union(a, b).alias("addresses")

    run = quarters.select("of", "place", F.lit(0).alias("power"), "addresses")
    runs, length = run, 1
    longest = quarters.agg(F.max("place")).first()[0] or 0
    while 2 * length <= longest:
        later = run.select("of", (F.col("place") - length).alias("place"), F.col("addresses").alias("later"))
        run = written(run.join(later, ["of", "place"]).select("of", "place", (F.col("power") + 1).alias("power"), both("addresses", "later")), "summary-runs")
        runs, length = runs.union(run), 2 * length

    first, last = (quarters.select("of", F.col("place").alias(f"{end}_place"), F.col("period").alias(f"{end}_period")) for end in ("first", "last"))
    spans = first.join(last, "of").where("first_place <= last_place")
    power = F.floor(F.log2(F.col("last_place") - F.col("first_place") + 1)).cast("int")
    spans = spans.withColumn("power", power).withColumn("second_place", F.expr("last_place - shiftleft(1, power) + 1"))
    for name in ("first", "second"):
        spans = spans.join(runs.select("of", F.col("place").alias(f"{name}_place"), "power", F.col("addresses").alias(f"{name}_run")), ["of", f"{name}_place", "power"])
    estimate = F.hll_sketch_estimate(F.hll_union("first_run", "second_run")).alias("n_addresses")
    return spans.select("of.city", "first_period", "last_period", estimate)
