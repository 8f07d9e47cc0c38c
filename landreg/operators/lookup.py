"""Dimension lookups and global row positions.

Joins with small tables are left to the planner: Catalyst broadcasts a side
whose estimated size (file statistics for a scanned table) is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans a
shuffle join as a broadcast once a stage has measured that a side is small.
Above the threshold the join stays a shuffle join, and adaptive skew handling
splits a partition that one hot key has swollen. Explicit broadcast hints are
kept for tables whose size has a structural bound (one row per partition, per
city of the city table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_city(df: DataFrame, cities: DataFrame, code: Column, name: str = "city", strict: bool = False) -> DataFrame:
    """Add the city name of ``code`` from ``city_codes``.

    Unknown codes give null, or with ``strict=True`` fail the job with the
    offending code.
    """
    dim = cities.select(F.col("city_code").alias("_code"), F.col("city_name").alias(name))
    out = df.withColumn("_code", code).join(dim, "_code", "left")
    if strict:
        unknown = F.col(name).isNull()
        out = out.withColumn(
            name,
            F.when(unknown, F.raise_error(F.concat(F.lit("unknown city code: "), F.coalesce("_code", F.lit("null")))))
            .otherwise(F.col(name))
            .cast("string"),
        )
    return out.drop("_code")


def with_position(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position under a total order, without funnelling rows through one task.

    Rows are range-partitioned and sorted on ``order``; each partition counts its
    rows, a tiny running sum over those counts gives every partition its offset,
    and each row adds its index within the partition. The range exchange is
    shared by both branches of the plan, so the data is shuffled once.
    ``order`` must be a total order over the rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pid", "_mid", "_offset")
    )
