"""Replacing stored registry files by newly downloaded versions.

The registry corrects files it has published. A refresh swaps the stored rows of
every file that was downloaded again, writes the store anew, and reports which
tower events the published timelines gain or lose by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.functions.paths import normalized
from landreg.operators.tower import FLAT_COLUMNS, tower_rows


def file_key(path: Column | str) -> Column:
    """What names a file in the store and in a download alike: its path below the first folder."""
    return F.regexp_replace(normalized(path), "^[^/]*/", "")


def refreshed(store: DataFrame, files: DataFrame, downloaded: DataFrame) -> DataFrame:
    """``store`` with the rows of every non-empty file of the listing ``files`` replaced by those in ``downloaded``.

    A file without rows still replaces its stored ones. Empty files, which come
    from failed downloads, change nothing. Columns are matched by name.
    """
    arrived = files.where("size_bytes > 0").select(file_key("file_path").alias("_file")).distinct()
    kept = store.withColumn("_file", file_key("file_path")).join(arrived, "_file", "left_anti").select(store.columns)
    fresh = downloaded.withColumn("_file", file_key("file_path")).join(arrived, "_file", "left_semi").drop("_file")
    return kept.unionByName(fresh, allowMissingColumns=True).select(store.columns)


def changed_events(before: DataFrame, after: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct tower events found only in one of two stores: (city, date, type, district, change).

    ``change`` is removed for events only in ``before`` and added for those only in
    ``after``. Events of both stores meet in one aggregation, where nulls are equal.
    """
    old, new = (tower_rows(rows, cities).withColumn("new", F.lit(is_new)) for rows, is_new in ((before, False), (after, True)))
    sides = old.union(new).groupBy(*FLAT_COLUMNS).agg(F.min("new").alias("only_new"), F.max("new").alias("in_new"))
    change = F.when(F.col("only_new"), "added").when(~F.col("in_new"), "removed").alias("change")
    return sides.select(*FLAT_COLUMNS, change).where("change is not null")


def run_refresh(store: DataFrame, files: DataFrame, downloaded: DataFrame, cities: DataFrame, new_path: str) -> DataFrame:
    """Write the refreshed store to ``new_path`` and return the tower events that it changes."""
    refreshed(store, files, downloaded).write.parquet(new_path)
    return changed_events(store, store.sparkSession.read.parquet(new_path), cities)
