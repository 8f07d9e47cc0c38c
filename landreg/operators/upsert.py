"""One current version per deal serial number, kept by upserts.

Quarterly files revise earlier registrations: the same serial number comes
back with another price or a note. The current version of a serial is the row
from the latest period (parent folder ``<year>S<quarter>``, compared as
numbers); among those the greatest price (as an integer), then the greatest
note (null lowest), then the greatest whole row (its columns compared in
order, nulls lowest), so the choice is total.

A state is two tables: ``current`` with the current row of each serial, and
``versions`` with one row per distinct version (a digest of the whole row).
An upsert adds files to both and rewrites none; readers merge what has been
added. Merging is a per-serial maximum plus a set union, both associative,
commutative and idempotent: re-applying a batch changes nothing, and batches
may be applied in any order with the same result. Tasks pass on only the best
row of each serial they read, and each version once, so a serial with very many
versions never gathers in one task or one row. Whole rows are sorted, compared and
moved as one text each (``row_text``), which takes about half the room. ``compact``
writes the merged table afresh from time to time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landreg.functions import digits_int, period_index
from landreg.functions.text import row_digest


def row_text(columns: list[str]) -> Column:
    """One text for a row of texts. Row texts are in the order of their rows, compared column by column with nulls lowest."""
    # A zero character ends a column, so within texts it is written as two others.
    escaped = (F.replace(F.replace(F.col(c), F.lit("\1"), F.lit("\1\2")), F.lit("\0"), F.lit("\1\1")) for c in columns)
    return F.concat_ws("\0", *(F.coalesce(F.concat(F.lit("\1"), text), F.lit("")) for text in escaped))


def from_row_text(parts: Column, place: int) -> Column:
    """The column at ``place`` of a row text that has been split at its zero characters."""
    text = F.replace(F.replace(F.substring(parts[place], 2, 1 << 30), F.lit("\1\1"), F.lit("\0")), F.lit("\1\2"), F.lit("\1"))
    return F.when(parts[place] != "", text)


def greatest_rows(rows: DataFrame, *keys: str, few_each: bool = False) -> DataFrame:
    """The row of each serial number, and of each value of ``keys``, that ranks highest, with the columns of ``rows``.

    Each task first ranks the rows it reads and passes only the best on, so a serial
    number with very many rows never gathers in one task. With ``few_each``, which says
    that there is no such serial number, rows are ranked only once they have gathered.
    """
    # Rows of one serial compare by their note before the other columns.
    order = ["note", *(c for c in rows.columns if c not in ("serial_no", "note", *keys))]
    ranked = rows.select("serial_no", *keys, period_index("file_path").alias("_period"), digits_int("total_price_ntd", "decimal(38,0)").alias("_price"), row_text(order).alias("_row"))
    if few_each:
        ranked = ranked.repartition("serial_no")
    highest_first = Window.partitionBy("serial_no", *keys).orderBy(F.desc("_period"), F.desc("_price"), F.desc("_row"))
    best = ranked.withColumn("_place", F.row_number().over(highest_first)).where("_place = 1").select("serial_no", *keys, F.split("_row", "\0").alias("_parts"))
    return best.select(*(from_row_text(F.col("_parts"), order.index(c)).alias(c) if c in order else c for c in rows.columns))


def current_rows(rows: DataFrame, few_each: bool = False) -> DataFrame:
    """Each serial number's current row, with the columns of ``rows``; for ``few_each`` see ``greatest_rows``."""
    return greatest_rows(rows, few_each=few_each)


def current_state(rows: DataFrame) -> DataFrame:
    """What a batch of registry rows adds to ``current``."""
    return current_rows(rows)


def version_state(rows: DataFrame) -> DataFrame:
    """``(serial_no, h)``: one row per distinct version of each serial."""
    return rows.select("serial_no", F.unhex(row_digest(rows.columns)).alias("h")).distinct()


def current_deals(current: DataFrame, versions: DataFrame) -> DataFrame:
    """The current-deals view: each serial's current row and its number of distinct versions."""
    counts = versions.groupBy("serial_no").agg(F.count(F.lit(1)).alias("versions"))
    return current.join(counts, "serial_no", "left").select(
        "serial_no",
        "file_path",
        "roc_date",
        "total_price_ntd",
        "unit_price_ntd_m2",
        "note",
        F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
    )


def upsert(rows: DataFrame, state_path: str) -> None:
    """Merge ``rows`` into the table at ``state_path``, which the first call makes.

    Only what the rows themselves contribute is written: the best row of each
    serial number they hold, and their versions.
    """
    current_state(rows).write.mode("append").parquet(f"{state_path}/current")
    version_state(rows).write.mode("append").parquet(f"{state_path}/versions")


def read_state(spark: SparkSession, state_path: str) -> tuple[DataFrame, DataFrame]:
    """``current`` and ``versions`` of a table, merged over all upserts so far."""
    # An upsert adds one row at most to each serial number.
    return current_rows(spark.read.parquet(f"{state_path}/current"), few_each=True), spark.read.parquet(f"{state_path}/versions").distinct()


def compact(spark: SparkSession, state_path: str, new_path: str) -> None:
    """Write the merged table to ``new_path``, so that reading it no longer pays for superseded rows."""
    current, versions = read_state(spark, state_path)
    current.write.parquet(f"{new_path}/current")
    versions.write.parquet(f"{new_path}/versions")
