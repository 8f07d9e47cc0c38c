"""Two-header CSV lines: banners, headers, data lines and field maps.

Downloaded registry files carry two header lines: line 1, the *banner*, names
the columns in Chinese; line 2 names them in English and is what the job uses.
Both may be repeated in the middle of a file. A lines table has one row per
text line: ``file_path``, 1-based ``line_no`` and the raw ``line`` (a leading
byte-order mark and a trailing carriage return are part of the line).

Classification rules, per file:

- a line equal (byte-exact) to line 1 or line 2 is a header line; all other
  lines are data lines;
- fields split on commas outside double quotes, after removing one trailing
  carriage return; quotes around a field are removed and doubled inner quotes
  become one; empty fields are null;
- line 2 names the fields; a data line's fields beyond the names are ignored and
  missing ones are null.

Each data line needs its own file's header, so a per-file table of (banner,
header) is joined to the lines. It has one row per file: adaptive execution
broadcasts it once measured small, and otherwise keeps a shuffle join whose
skew handling splits a file holding a large share of all lines. No step orders
a whole file in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.functions.paths import parent_folder, source_tag
from landreg.functions.text import COMMAS, CsvFormat, computed_once, csv_field_count, csv_fields, raw_csv_fields, strip_bom, strip_cr

# English header names of registry CSV files and the column names used for them
# in the registry tables, in header order of the sale layout, followed by the
# four columns of sale files from ROC year 108 on and the three presale columns.
HEADER_TO_COLUMN = {
    "The villages and towns urban district": "district",
    "transaction target": "deal_target",
    "land location or building address": "address",
    "land transfer area square meter": "land_area_m2",
    "urban land use zone": "zoning",
    "transaction year month and day": "roc_date",
    "transaction pieces": "deal_units",
    "transfer floor": "transfer_floor",
    "total floor number": "total_floors",
    "building state": "building_type",
    "main use": "main_use",
    "main building material": "main_material",
    "construction completion date": "completed_roc",
    "building transfer area square meter": "building_area_m2",
    "rooms": "rooms",
    "halls": "halls",
    "bathrooms": "baths",
    "partitioned": "partitioned",
    "management organization": "managed",
    "total price NTD": "total_price_ntd",
    "unit price NTD per square meter": "unit_price_ntd_m2",
    "parking type": "parking_type",
    "parking area square meter": "parking_area_m2",
    "parking price NTD": "parking_price_ntd",
    "note": "note",
    "serial number": "serial_no",
    "main building area": "main_area_m2",
    "auxiliary building area": "aux_area_m2",
    "balcony area": "balcony_area_m2",
    "elevator": "elevator",
    "project name": "project_name",
    "building and unit": "unit_no",
    "cancellation": "cancellation",
}


def file_heads(lines: DataFrame) -> DataFrame:
    """Per file: ``banner`` (the line with the smallest line number) and ``header`` (line 2).

    Only lines 1 and 2 are read, a filter the Parquet scan applies itself.
    """
    first_two = lines.where(F.col("line_no") <= 2)
    heads = first_two.groupBy("file_path").agg(
        F.min_by("line", "line_no").alias("banner"),
        F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("header"),
    )
    return heads.withColumn("names", header_names(F.col("header")))


def with_heads(lines: DataFrame) -> DataFrame:
    """Lines with their file's ``banner``, ``header`` and header ``names`` columns."""
    heads = file_heads(lines)
    return lines.join(heads, "file_path", "left")


def drop_banner(lines: DataFrame) -> DataFrame:
    """Lines other than those byte-equal to their file's banner, in their original numbering."""
    heads = lines.where(F.col("line_no") == 1).select("file_path", F.col("line").alias("banner")).distinct()
    return lines.join(heads, "file_path").where(F.col("line") != F.col("banner")).select(
        "file_path", "line_no", "line"
    )


def is_header_line(line: Column, banner: Column, header: Column) -> Column:
    return F.coalesce(line == banner, F.lit(False)) | F.coalesce(line == header, F.lit(False))


def header_names(header: Column, form: CsvFormat = COMMAS) -> Column:
    """Field names of a header line (carriage return and byte-order mark removed), all different.

    A field without a name is called ``_c`` and its position from 0; names that
    occur more than once get their positions appended, as Spark's CSV reader does.
    """

    def apart(names: Column, between: str) -> Column:
        def name(n: Column, i: Column) -> Column:
            return F.when(F.size(F.filter(names, lambda m: m == n)) > 1, F.concat(n, F.lit(between), i.cast("string"))).otherwise(n)

        return F.transform(names, name)

    def names(line: Column) -> Column:
        fields = F.transform(csv_fields(strip_bom(strip_cr(line)), form), lambda n, i: F.coalesce(n, F.concat(F.lit("_c"), i.cast("string"))))
        return computed_once(computed_once(fields, lambda n: apart(n, "")), lambda n: apart(n, "_"))

    return computed_once(header, names)


def fit_width(values: Column, width: Column) -> Column:
    """``values`` cut or padded with nulls to exactly ``width`` elements."""
    padding = F.array_repeat(F.lit(None).cast("string"), width)
    return F.slice(F.concat(values, padding), F.lit(1), width)


def fields_map(names: Column, values: Column) -> Column:
    """Map of each name to the value at its position (null when the line is shorter)."""
    return F.map_from_arrays(names, fit_width(values, F.size(names)))


def data_lines(with_head_cols: DataFrame) -> DataFrame:
    """Data lines of lines that carry ``banner`` and ``header``."""
    return with_head_cols.where(~is_header_line(F.col("line"), F.col("banner"), F.col("header")))


def parse_lines(lines: DataFrame, heads_known: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per data line: ``file_path``, ``line_no`` and ``fields`` (name to value map), plus ``carry`` columns."""
    withh = lines if heads_known else with_heads(lines)
    data = data_lines(withh).where(F.col("header").isNotNull())
    return data.select(
        "file_path",
        *carry,
        "line_no",
        fields_map(F.col("names"), csv_fields(F.col("line"))).alias("fields"),
    )


def registry_columns(parsed: DataFrame, keep: list[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parsed field maps as registry columns (names aligned by header name, absent ones null)."""
    wanted = keep or list(HEADER_TO_COLUMN.values())
    inverse = {v: k for k, v in HEADER_TO_COLUMN.items()}
    return parsed.select(
        "file_path",
        *carry,
        *[F.col("fields").getItem(inverse[c]).alias(c) for c in wanted],
    )


def header_layouts(lines: DataFrame) -> DataFrame:
    """Each distinct header line (line 2, carriage return and byte-order mark removed) and its files."""
    headers = lines.where(F.col("line_no") == 2).select(
        "file_path", strip_bom(strip_cr(F.col("line"))).alias("header")
    )
    per = headers.groupBy("header").agg(
        F.count(F.lit(1)).alias("n_files"), F.min("file_path").alias("first_file")
    )
    names = csv_fields(F.col("header"))
    return per.select(
        "header",
        F.size(raw_csv_fields(F.col("header"))).cast("int").alias("n_columns"),
        names.alias("columns"),
        "n_files",
        "first_file",
    )


def malformed_lines(lines: DataFrame, heads_known: bool = False) -> DataFrame:
    """Data lines whose field count differs from their file's header field count."""
    withh = lines if heads_known else with_heads(lines)
    data = data_lines(withh).where(F.col("header").isNotNull())
    counted = data.select(
        "file_path",
        "line_no",
        csv_field_count(F.col("line")).cast("int").alias("n_fields"),
        F.size("names").cast("int").alias("n_header"),
        "line",
    )
    return counted.where(F.col("n_fields") != F.col("n_header"))


def first_file_names(lines: DataFrame) -> list[str] | None:
    """Header names of the smallest file path that has a line 2 (one header line is read)."""
    row = (
        lines.where(F.col("line_no") == 2)
        .groupBy()
        .agg(F.min_by("line", "file_path").alias("header"))
        .select(header_names(F.col("header")).alias("names"))
        .first()
    )
    return None if row is None or row["names"] is None else list(row["names"])


def union_by_position(lines: DataFrame) -> DataFrame:
    """Every data line of every file as ``values`` under the first file's column names, by position.

    This combines per-file frames the way a positional union does: field ``i`` goes
    to name ``i`` whatever the line's own header says; missing fields are null
    and extra fields are dropped. Only the first file's header line is taken to
    the driver, to become a literal.
    """
    names = first_file_names(lines)
    if names is None:
        names = []
    width = len(names)
    data = data_lines(with_heads(lines)).where(F.col("header").isNotNull())
    positional = fit_width(csv_fields(F.col("line")), F.lit(width))
    return data.select(
        "file_path",
        "line_no",
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("names"),
        positional.alias("values"),
    )


def with_period(parsed: DataFrame) -> DataFrame:
    """Add ``period``: the parent folder of the file (e.g. ``108S1``)."""
    return parsed.withColumn("period", parent_folder("file_path"))


def write_parsed(parsed: DataFrame, path: str) -> None:
    """Write parsed lines as a new Parquet table partitioned by period folder."""
    with_period(parsed).write.partitionBy("period").parquet(path)


def union_all(*frames: DataFrame) -> DataFrame:
    """Union of DataFrames by column position, names from the first, duplicates kept."""
    return reduce(DataFrame.union, frames)


def with_source_tag(df: DataFrame, path_col: str = "file_path", name: str = "source_tag") -> DataFrame:
    """Stamp each row with its file's tag (``103S1/A_lvr_land_A.csv`` gives ``103_1_A_A``)."""
    return df.withColumn(name, source_tag(path_col))
