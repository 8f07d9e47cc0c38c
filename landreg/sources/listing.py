"""File listings: which registry files a run reads, and which of them are empty.

A run reads the files named ``*_lvr_land_*.csv`` exactly one folder below a
batch root (``<root>/<period>/<name>``). Zero-byte files occur in real
downloads; they are listed, reported, and left out of reading without failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landreg.functions.paths import matches_listing_glob

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)


def list_deal_files(files: DataFrame) -> DataFrame:
    """Rows of a listing ``(file_path, size_bytes, ...)`` a run would read, empty files included."""
    return files.where(matches_listing_glob("file_path")).select("file_path", "size_bytes")


def nonempty_deal_files(files: DataFrame) -> DataFrame:
    """The listed files with at least one byte."""
    return list_deal_files(files).where(F.col("size_bytes") > 0)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """``(file_path, size_bytes, modified_at)`` of files matching a Hadoop glob, zero-byte files included.

    Listing is metadata work the driver does for every file scan anyway; here it
    goes through the cluster's file system API, so any Hadoop-supported storage
    works.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(conf)
    statuses = fs.globStatus(path) or []
    import datetime as dt

    rows = [
        (
            str(s.getPath().toString()),
            int(s.getLen()),
            dt.datetime.fromtimestamp(s.getModificationTime() / 1000.0, tz=dt.timezone.utc),
        )
        for s in statuses
        if s.isFile()
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)
