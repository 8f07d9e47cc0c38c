"""The previous row of a group under an order, without putting a group in one task.

A window ``lag`` over ``partitionBy(key)`` sends each key to one task, so a
key holding a third of all rows becomes a third of the job in one task.
Here rows are range-partitioned on (key, order) instead, which splits even
a single huge key across partitions of balanced size. Within a partition the
previous row is found by a window over the partition id (one partition's rows,
balanced by construction); the first row of each partition takes the last
row of the nearest earlier non-empty partition, from a table with one row per
partition that is broadcast. A previous row counts only when its key is the
same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], carry: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the same key.

    ``keys + order`` must order the rows totally (add a unique column to break
    ties), so that re-reading the sorted data always gives the same order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c) for c in keys + order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    packed = F.struct(*[F.col(c).alias(c) for c in keys + carry])
    w = Window.partitionBy("_pid").orderBy("_mid")
    local = tagged.withColumn("_prev", F.lag(packed).over(w))
    lasts = tagged.groupBy("_pid").agg(F.max_by(packed, F.col("_mid")).alias("_last"))
    boundary = lasts.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_boundary"))
    joined = local.join(F.broadcast(boundary), "_pid", "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.col("_boundary"))
    )
    same_key: Column = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"_prev.{k}").eqNullSafe(F.col(k))
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(same_key, F.col(f"_prev.{c}")))
    return out.drop("_pid", "_mid", "_prev", "_boundary")
