"""Matching parking details with their deals while both are still arriving.

Details and deals come from separate files in any order. Both are read as streams. A row
comes out once: as matched as soon as its partner, a row of the other kind with its serial
number, is there, or as unmatched when ``WAIT`` has passed on both streams without one.

Each trigger adds its new rows, without copies, to a table beside the query's progress and
joins that table with itself by serial number. So what is remembered lies on disk, not in
the memory of the executors. Every stored row has the number of its trigger, which tells
what has come out before; a replayed trigger replaces its own rows only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landreg.streaming.ingest import BATCH, _start, write_batch

#: How long after a row its partner may arrive, and how much later than newer rows a row may come.
WAIT = "30 days"
DETAILS = ("parking_type", "parking_price_ntd", "parking_area_m2", "parking_floor")
MATCHES = "serial_no string, status string, " + ", ".join(f"{c} string" for c in DETAILS)
#: An arrived row. ``parked`` tells whether a deal has a parking type; it is null for details.
ROW = ["serial_no", *DETAILS, "parked"]
#: A stored row. A copy that arrived before the stored one is a ``repeat``: it can be a partner, but does not come out.
SEEN = ", ".join(f"{c} string" for c in ROW[:-1]) + f", parked boolean, arrived timestamp, repeat boolean, {BATCH} long"


def arriving(details: DataFrame, deals: DataFrame) -> DataFrame:
    """The rows of both streams as one; ``arrived`` holds the arrival of each."""
    deal_rows = deals.select("serial_no", F.col("parking_type").isNotNull().alias("parked"), "arrived")
    detail_rows = details.select("serial_no", *DETAILS, F.lit(None).cast("boolean").alias("parked"), "arrived")
    return detail_rows.unionByName(deal_rows, allowMissingColumns=True)


def new_rows(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """The different rows of a trigger that are not among the rows ``seen`` before, or only with a later arrival."""
    known = seen.select(*ROW, F.col("arrived").alias("known"))
    firsts = known.unionByName(batch, allowMissingColumns=True).groupBy(*ROW).agg(F.min("known").alias("known"), F.min("arrived").alias("arrived"))
    return firsts.where("known is null or arrived < known").select(*ROW, "arrived", F.col("known").isNotNull().alias("repeat"))


def decided(seen: DataFrame, batch_id: int, before: datetime | None, now: datetime | None) -> DataFrame:
    """``(serial_no, status, ...details)`` of the rows whose match, or lack of one, the trigger ``batch_id`` has settled.

    No row that arrived earlier than ``before`` was expected when the trigger began, and
    none earlier than ``now`` is expected after it; both are null while a stream is empty.
    """
    is_deal, is_new = F.col("parked").isNotNull(), F.col(BATCH) == batch_id
    # The first arrival of each kind, with and without this trigger's rows.
    partners = seen.where("serial_no is not null").groupBy("serial_no").agg(
        F.min(F.when(is_deal, F.col("arrived"))).alias("deal"),
        F.min(F.when(is_deal & ~is_new, F.col("arrived"))).alias("earlier_deal"),
        F.min(F.when(~is_deal, F.col("arrived"))).alias("detail"),
    )
    waiting = seen.where(~F.col("repeat") & F.coalesce("parked", F.lit(True))).withColumn("due", F.col("arrived") + F.expr(f"interval {WAIT}"))
    if before is not None:
        waiting = waiting.where(is_new | (F.col("due") >= F.lit(before)))

    def in_time(partner: Column) -> Column:
        return F.coalesce(partner <= F.col("due"), F.lit(False))

    has_partner = in_time(F.when(is_deal, F.col("detail")).otherwise(F.col("deal")))
    matched = ~is_deal & has_partner & (is_new | ~in_time(F.col("earlier_deal")))
    given_up = F.lit(False) if now is None else ~has_partner & (F.col("due") < F.lit(now))
    status = F.when(has_partner, "matched").when(is_deal, "no_details").otherwise("no_deal").alias("status")
    return waiting.join(partners, "serial_no", "left").where(matched | given_up).select("serial_no", status, *DETAILS)


def start_parking_matches(details: DataFrame, deals: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the matches of two streams to ``result_path``; a restart goes on from ``checkpoint``.

    A detail row is matched if any deal row has its serial number, and no_deal if not. A deal with a
    parking type in any of its rows, but without details, gives one row with status no_details.
    """
    spark = details.sparkSession
    seen_path, clock_path = f"{checkpoint}/seen-rows", f"{checkpoint}/last-arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        is_deal = F.col("parked").isNotNull()
        latest = batch.agg(F.max(F.when(is_deal, F.col("arrived"))).alias("deal"), F.max(F.when(~is_deal, F.col("arrived"))).alias("detail"))
        write_batch(latest, clock_path, batch_id)
        clock = spark.read.schema(f"deal timestamp, detail timestamp, {BATCH} long").parquet(clock_path)

        def expected_from(batches: DataFrame) -> datetime | None:
            slower = batches.agg(F.max("deal").alias("deal"), F.max("detail").alias("detail")).where("deal is not null and detail is not null")
            found = slower.select(F.least("deal", "detail") - F.expr(f"interval {WAIT}")).first()
            return found and found[0]

        before, now = expected_from(clock.where(F.col(BATCH) < batch_id)), expected_from(clock.where(F.col(BATCH) <= batch_id))
        earlier = spark.createDataFrame([], SEEN) if batch_id == 0 else spark.read.schema(SEEN).parquet(seen_path).where(F.col(BATCH) < batch_id)
        write_batch(new_rows(earlier, batch), seen_path, batch_id)
        seen = spark.read.schema(SEEN).parquet(seen_path).where(F.col(BATCH) <= batch_id)
        write_batch(decided(seen, batch_id, before, now), result_path, batch_id)

    return _start(arriving(details, deals), handle, checkpoint, available_now)


def matched_parking(spark: SparkSession, result_path: str) -> DataFrame:
    """Everything matched or given up so far."""
    return spark.read.schema(MATCHES).parquet(result_path).select("serial_no", "status", *DETAILS)
