"""Every version of each deal with the quarters in which it held.

A serial number has one version per period (parent folder ``<year>S<quarter>``)
in which it is registered: the row that would be its current one if the period
were the latest. A version holds from its period until the serial's next one, so
the register as of any quarter can be read back (``as_of``).

The history is stored as the versions themselves, without an end. Adding files
only appends their versions, and a reader finds each end from the serial's next
period. So a new quarter closes what it replaces, a late file of an earlier
quarter takes its place between the versions around it, and no stored row is
ever rewritten, whatever the order of loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landreg.functions import period, period_index
from landreg.operators.upsert import greatest_rows

VALUES = ["roc_date", "total_price_ntd", "unit_price_ntd_m2", "note"]


def versions(rows: DataFrame) -> DataFrame:
    """Each serial's best row in each period, with the period's number as ``quarter``."""
    return greatest_rows(rows.withColumn("quarter", period_index("file_path")), "quarter")


def add_files(rows: DataFrame, path: str) -> None:
    """Add the versions in ``rows`` to the history at ``path``, which the first call makes."""
    versions(rows).write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """``(serial_no, valid_from, valid_to, ...)`` with the values of each version; the last has no ``valid_to``."""
    # Each load adds one row at most to a serial number and quarter.
    held = greatest_rows(spark.read.parquet(path), "quarter", few_each=True).withColumn("valid_from", period("file_path"))
    following = F.lead("valid_from").over(Window.partitionBy("serial_no").orderBy("quarter"))
    return held.select("serial_no", "valid_from", following.alias("valid_to"), *VALUES)


def as_of(history: DataFrame, quarter: str) -> DataFrame:
    """The register as it stood in a quarter such as ``108S1``: one version per serial registered by then."""

    def number(text: F.Column) -> F.Column:
        return period_index(F.concat(text, F.lit("/")))

    asked = number(F.lit(quarter))
    return history.where((number(F.col("valid_from")) <= asked) & (F.col("valid_to").isNull() | (number(F.col("valid_to")) > asked)))
