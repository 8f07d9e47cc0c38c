"""Whole jobs: registry CSV files (loose or in ZIP archives) to per-city JSON timelines.

The job reads every ``*_lvr_land_*.csv`` file one folder below a batch root,
drops each file's banner and header lines (and their repeats), parses fields
by each file's own header (so layouts line up by column name), keeps the
residential tower deals, decodes city and date, deduplicates, nests the rows
into one document per city and writes the documents as two JSON array files.
Zero-byte files are skipped and reported as empty in ``load-report.json``, which
lists every file beside the documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landreg.functions.text import CsvFormat
from landreg.operators.nesting import city_documents
from landreg.operators.tower import distinct_tower_rows, require_decodable
from landreg.sinks.json_parts import read_json_parts, write_json_array, write_json_parts
from landreg.sources.archives import member_files, member_texts, zip_members
from landreg.sources.files import lines_from_texts, read_columns, read_fields
from landreg.sources.lines import parse_lines, registry_columns
from landreg.sources.listing import list_files
from landreg.tables import written

REPORT_NAME = "load-report.json"
TOWER_INPUT_COLUMNS = ["roc_date", "total_floors", "building_type", "district", "main_use"]


@dataclass
class EtlResult:
    """Documents ``(city, part, doc)``, the per-file load report, and the written JSON files."""

    documents: DataFrame
    files: DataFrame
    outputs: list[str]


def tower_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Registry columns needed by the tower query, from lines carrying their file's first two lines."""
    return registry_columns(parse_lines(lines, heads_known=True), keep=TOWER_INPUT_COLUMNS)


def documents_from_lines(lines: DataFrame, cities: DataFrame, drop_last_slot: bool = False) -> DataFrame:
    """Per-city documents from numbered lines of two-header CSV files."""
    flat = distinct_tower_rows(tower_rows_from_lines(lines), cities)
    return city_documents(flat, drop_last_slot=drop_last_slot)


def _report(listing: DataFrame, out_dir: str) -> DataFrame:
    """Write a listing (file_path, size_bytes and more) with each file's status, and return it as read back.

    Files without a size could not be read and are broken.
    """
    status = F.when(F.col("size_bytes") > 0, "loaded").when(F.col("size_bytes") == 0, "empty").otherwise("broken")
    rows = listing.select("*", status.alias("status"))
    path = write_json_array(rows.select(F.col("file_path").alias("city"), F.to_json(F.struct("*")).alias("doc")), out_dir, REPORT_NAME)
    return listing.sparkSession.read.schema(rows.schema).option("multiLine", "true").json(path)


def _write(docs: DataFrame, out_dir: str) -> tuple[DataFrame, list[str]]:
    """Write both part files, and return the documents as read back from them.

    Ranking the cities into parts and writing the documents both read the
    documents, so they are kept (memory, spilling to disk) for the write; a
    lost block is recomputed from the plan.
    """
    kept = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = write_json_parts(kept, out_dir)
    finally:
        kept.unpersist()
    return read_json_parts(docs.sparkSession, out_dir), outputs


def run_files_to_json(
    spark: SparkSession, batch_root: str, cities: DataFrame, out_dir: str, drop_last_slot: bool = False, strict: bool = False
) -> EtlResult:
    """Read ``<batch_root>/*/*_lvr_land_*.csv``, write ``result-part1.json`` and ``result-part2.json`` to ``out_dir``.

    A ``strict`` run raises ``UndecodableDeals`` before it writes anything if the tower
    query would have to turn a floor count, date or city into null.
    """
    pattern = f"{batch_root.rstrip('/')}/*/*_lvr_land_*.csv"
    rows = read_columns(spark, pattern, TOWER_INPUT_COLUMNS)
    if strict:
        require_decodable(rows, cities)
    report = _report(list_files(spark, pattern).select("file_path", "size_bytes"), out_dir)
    flat = distinct_tower_rows(rows, cities)
    docs, outputs = _write(city_documents(flat, drop_last_slot=drop_last_slot), out_dir)
    return EtlResult(docs, report, outputs)


def run_archives_to_json(
    spark: SparkSession, archives: DataFrame, cities: DataFrame, out_dir: str, drop_last_slot: bool = False, strict: bool = False
) -> EtlResult:
    """Extract quarterly ZIP archives in the cluster and run the same job on their CSV members.

    ``archives`` has ``(archive_path, content)`` rows, e.g. from
    ``spark.read.format("binaryFile")`` renamed, or an archive table. Archives and
    members that can't be unpacked are reported as broken and left out. ``strict`` is as
    in ``run_files_to_json``.
    """
    members = written(zip_members(archives), "archive-members")
    lines = lines_from_texts(member_texts(members))
    if strict:
        require_decodable(tower_rows_from_lines(lines), cities)
    size = F.when(F.col("content").isNotNull(), F.col("n_bytes")).alias("size_bytes")
    closed = members.where("member is null").select(F.col("archive_path").alias("file_path"), F.lit(None).cast("long").alias("size_bytes"))
    report = _report(member_files(members).select("file_path", size).union(closed), out_dir)
    docs, outputs = _write(documents_from_lines(lines, cities, drop_last_slot), out_dir)
    return EtlResult(docs, report, outputs)


def run_files_to_table(
    spark: SparkSession, pattern: str, table_path: str, report_dir: str, formats: Mapping[str, CsvFormat] | None = None
) -> DataFrame:
    """Write every data line of the files matching a glob to a table of (file_path, fields), and return it.

    ``load-report.json`` in ``report_dir`` lists every file as loaded or empty, with
    its number of rows. Damaged lines and headers are loaded too, and ``formats`` tells
    kinds of files with their own separator and quote (see ``read_fields``).
    """
    read_fields(spark, pattern, formats).write.parquet(table_path)
    table = spark.read.parquet(table_path)
    # File listings and scans write the start of a path with one slash or three.
    place = F.regexp_replace("file_path", "^[a-z0-9]+:/+", "/").alias("place")
    counts = table.groupBy(place).agg(F.count(F.lit(1)).alias("n_rows"))
    listed = list_files(spark, pattern).select("*", place).join(counts, "place", "left")
    _report(listed.select("file_path", "size_bytes", F.coalesce("n_rows", F.lit(0)).alias("n_rows")), report_dir)
    return table


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """``(archive_path, content)`` of ZIP files matching a glob."""
    return spark.read.format("binaryFile").load(pattern).select(F.col("path").alias("archive_path"), "content")
