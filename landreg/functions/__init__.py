"""Column-to-column decoders for registry values: floor counts, ROC dates, paths, CSV text."""

from landreg.functions.dates import gregorian_year, is_real_date, roc_month, roc_to_date, roc_to_iso, roc_year
from landreg.functions.numerals import floors_valid, parse_floors
from landreg.functions.paths import (
    batch_root,
    city_code,
    file_kind,
    file_name,
    parent_folder,
    period,
    period_index,
    period_quarter,
    period_year,
    rel_path,
    source_tag,
    tag_city_code,
)
from landreg.functions.text import csv_field_count, csv_fields, digits_int, is_blank, labelled_count, strip_bom, strip_cr

__all__ = [
    "batch_root",
    "city_code",
    "csv_field_count",
    "csv_fields",
    "digits_int",
    "file_kind",
    "file_name",
    "floors_valid",
    "gregorian_year",
    "is_blank",
    "is_real_date",
    "labelled_count",
    "parent_folder",
    "parse_floors",
    "period",
    "period_index",
    "period_quarter",
    "period_year",
    "rel_path",
    "roc_month",
    "roc_to_date",
    "roc_to_iso",
    "roc_year",
    "source_tag",
    "strip_bom",
    "strip_cr",
    "tag_city_code",
]
