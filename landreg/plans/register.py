"""The current deal register, built from everything downloaded so far.

A registry file may be at hand in several versions: as stored rows, as a landing
file and as a member of a ZIP archive. Only its newest version counts. Which one that
is follows from the listings alone, one short row per version, so the text of
superseded files is neither parsed nor moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landreg.functions.paths import file_name
from landreg.operators.upsert import current_rows
from landreg.plans.refresh import file_key
from landreg.sources.archives import zip_members
from landreg.sources.files import lines_from_texts
from landreg.sources.lines import parse_lines, registry_columns
from landreg.tables import written

STORE, LANDING, ARCHIVE = "store", "landing", "archive"
REGISTER_COLUMNS = ["serial_no", "file", "source", "roc_date", "total_price_ntd", "unit_price_ntd_m2", "note"]


def _member_key() -> Column:
    """The file that a member of ``<root>/<batch>/zip/<period>.zip`` is a version of: ``<batch>/<period>/<member>``."""
    batch = F.regexp_replace(file_key("archive_path"), "/[^/]*/[^/]*$", "")
    return F.concat_ws("/", batch, "period", "member")


def file_versions(store: DataFrame, files: DataFrame, archives: DataFrame, members: DataFrame) -> DataFrame:
    """``(file, source, path, modified_at, size_bytes, status)`` of every version of every registry file.

    The newest readable version of a file that isn't empty has status used, older ones
    replaced. At equal times a landing file is newer than an archive's, and stored rows
    are older than both. Other versions are empty or broken; an archive that can't be
    opened is one broken version without a file.
    """
    no_time, no_size = F.lit(None).cast("timestamp"), F.lit(None).cast("long")
    stored = store.select(file_key("file_path").alias("file"), F.lit(STORE), F.col("file_path"), no_time, no_size, F.lit(True)).distinct()
    landed = files.select(file_key("file_path"), F.lit(LANDING), "file_path", "modified_at", "size_bytes", F.lit(True))
    times = archives.groupBy("archive_path").agg(F.max("modified_at").alias("modified_at"))
    packed = members.join(times, "archive_path").select(
        F.when(F.col("member").isNotNull(), _member_key()), F.lit(ARCHIVE), "archive_path", "modified_at", "n_bytes", F.col("content").isNotNull()
    )
    names = ["file", "source", "path", "modified_at", "size_bytes", "readable"]
    listed = stored.toDF(*names).union(landed).union(packed).where(F.col("file").isNull() | file_name("file").rlike(r"_lvr_land_.*\.csv\z"))
    fault = F.when(~F.col("readable"), "broken").when(F.col("size_bytes") == 0, "empty")
    age = F.struct(F.col("source") != STORE, "modified_at", F.col("source") == LANDING, "path")
    rated = listed.select("*", fault.alias("fault"), F.when(fault.isNull(), age).alias("age"))
    newest = F.col("age") == F.max("age").over(Window.partitionBy("file"))
    status = F.coalesce("fault", F.when(newest, "used").otherwise("replaced"))
    return rated.select("file", "source", "path", "modified_at", "size_bytes", status.alias("status"))


def build_register(store: DataFrame, files: DataFrame, lines: DataFrame, archives: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the register to ``<path>/register`` and its sources to ``<path>/versions``, and return both as read back.

    The register has one row per serial number in the files that count: its current row,
    with the ``file`` (``<batch>/<period>/<name>``) and ``source`` it comes from. Rows
    without a serial number are left out. ``versions`` is as in ``file_versions``.
    """
    spark = store.sparkSession
    members = written(zip_members(archives), "archive-members")
    file_versions(store, files, archives, members).write.parquet(f"{path}/versions")
    versions = spark.read.parquet(f"{path}/versions")

    def used(source: str) -> DataFrame:
        return versions.where((F.col("status") == "used") & (F.col("source") == source))

    landed = parse_lines(lines.join(used(LANDING).select(F.col("path").alias("file_path")), "file_path", "left_semi"))
    named = members.where("content is not null").select(_member_key().alias("file_path"), "archive_path", "content")
    chosen = used(ARCHIVE).select(F.col("file").alias("file_path"), F.col("path").alias("archive_path"))
    texts = named.join(chosen, ["file_path", "archive_path"], "left_semi").select(
        "file_path", F.make_valid_utf8(F.col("content").cast("string")).alias("text")
    )
    packed = parse_lines(lines_from_texts(texts), heads_known=True)
    kept = store.join(used(STORE).select(F.col("path").alias("file_path")), "file_path", "left_semi").select(store.columns)
    parts = [
        kept.withColumns({"file_path": file_key("file_path"), "source": F.lit(STORE)}),
        registry_columns(landed).withColumns({"file_path": file_key("file_path"), "source": F.lit(LANDING)}),
        registry_columns(packed).withColumn("source", F.lit(ARCHIVE)),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    current = current_rows(rows.select(*store.columns, "source").where("serial_no is not null"))
    current.withColumnRenamed("file_path", "file").select(REGISTER_COLUMNS).write.parquet(f"{path}/register")
    return spark.read.parquet(f"{path}/register"), versions
