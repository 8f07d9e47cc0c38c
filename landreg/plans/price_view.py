"""A stored table of district prices that follows the files it was counted from.

The view holds each district's number, mean and median of unit prices of homes. When
files are downloaded again, only they are counted: what they held before is known per
file and taken away, what they hold now is added, and only districts for which that
makes a difference get a new row.

Below the view's folder lie

- ``files``: prices per file, district and price, as changes per update, by quarter;
- ``prices``: the same changes per district and price, by bucket of districts;
- ``view``: the whole view after each update, one folder for each.

An update writes only under its own number, and reads only what earlier ones wrote. One
that was interrupted can so be run again under its number, and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landreg.functions.paths import parent_folder
from landreg.operators.reports import residential_priced, with_file_city
from landreg.plans.refresh import file_key
from landreg.tables import written

BUCKETS = 64
_FILES = "file string, city string, district string, price long, n long, number int, quarter string"
_PRICES = "city string, district string, price long, n long, number int, bucket int"


def _file_prices(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """How often each price occurs per file and district; repeated rows count once."""
    priced = with_file_city(residential_priced(rows), cities)
    return priced.groupBy(file_key("file_path").alias("file"), "city", "district", F.col("unit_price").alias("price")).agg(F.count(F.lit(1)).alias("n"))


def _statistics(prices: DataFrame) -> DataFrame:
    """The view's rows from the number of each price; a district holds few different prices compared with its deals."""
    held = prices.groupBy("city", "district", "price").agg(F.sum("n").alias("n")).where("n > 0")
    return held.groupBy("city", "district").agg(
        F.sum("n").alias("n"),
        (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("avg_unit_price"),
        F.percentile("price", 0.5, F.col("n")).alias("median_unit_price"),
    )


def _record(changes: DataFrame, path: str, number: int) -> None:
    """Keep an update's changes, by file and by district."""
    by_district = changes.groupBy("city", "district", "price").agg(F.sum("n").alias("n")).where("n <> 0")
    tables = {
        "files": (changes.withColumn("quarter", parent_folder("file")), "quarter"),
        "prices": (by_district.withColumn("bucket", F.pmod(F.xxhash64("city", "district"), F.lit(BUCKETS)).cast("int")), "bucket"),
    }
    for name, (table, part) in tables.items():
        rows = table.withColumn("number", F.lit(number))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("number", part).parquet(f"{path}/{name}")


def create_price_view(rows: DataFrame, cities: DataFrame, path: str) -> DataFrame:
    """Count the view from all stored rows, as update 0 of the folder ``path``, and return it."""
    counted = written(_file_prices(rows, cities), "view-prices")
    _record(counted, path, 0)
    _statistics(counted).write.mode("overwrite").parquet(f"{path}/view/0")
    return read_price_view(rows.sparkSession, path, 0)


def read_price_view(spark: SparkSession, path: str, number: int) -> DataFrame:
    """``(city, district, n, avg_unit_price, median_unit_price)`` as update ``number`` left it."""
    return spark.read.parquet(f"{path}/view/{number}")


def update_price_view(files: DataFrame, downloaded: DataFrame, cities: DataFrame, path: str, number: int) -> DataFrame:
    """Apply a download as update ``number``, one more than the last, and return the new view.

    Every file of the listing ``files`` that isn't empty replaces what was counted from
    it, even if ``downloaded`` holds no row of it. Empty files change nothing.
    """
    spark = files.sparkSession
    arrived = written(files.where("size_bytes > 0").select(file_key("file_path").alias("file")).distinct(), "view-files")
    quarters = [r.quarter for r in arrived.select(parent_folder("file").alias("quarter")).distinct().collect()]
    earlier = spark.read.schema(_FILES).parquet(f"{path}/files").where((F.col("number") < number) & F.col("quarter").isin(quarters))
    columns = "file", "city", "district", "price"
    old = earlier.join(arrived, "file", "left_semi").select(*columns, (-F.col("n")).alias("n"))
    new = _file_prices(downloaded, cities).join(arrived, "file", "left_semi").select(*columns, "n")
    changes = written(old.union(new).groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0"), "view-changes")
    _record(changes, path, number)

    place = F.struct("city", "district")
    recorded = spark.read.schema(_PRICES).parquet(f"{path}/prices").where(F.col("number") <= number)
    touched = written(recorded.where(F.col("number") == number).select(place.alias("place"), "bucket").distinct(), "view-districts")
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
    prices = recorded.where(F.col("bucket").isin(buckets)).withColumn("place", place).join(touched.select("place"), "place", "left_semi")
    before = read_price_view(spark, path, number - 1)
    kept = before.withColumn("place", place).join(touched.select("place"), "place", "left_anti").select(before.columns)
    kept.union(_statistics(prices)).write.mode("overwrite").parquet(f"{path}/view/{number}")
    return read_price_view(spark, path, number)
