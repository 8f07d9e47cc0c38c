"""Validating raw registry rows into typed columns, with a quarantine for failures.

Every value in a registry row is text. A row is valid when its ROC date names a
real calendar day, its prices are integers (or missing), its building area is
a decimal with at most two places (or missing) and its floor count decodes.
Valid rows become typed rows; every other row goes unchanged to a quarantine
table with the first rule it failed, so valid plus quarantined rows always
equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code, digits_int, floors_valid, parse_floors, period, roc_to_date
from landreg.operators.lookup import with_city

TYPED_COLUMNS = [
    "file_path",
    "serial_no",
    "city",
    "period",
    "deal_date",
    "floors",
    "total_price_ntd",
    "unit_price_ntd_m2",
    "building_area_m2",
]
AREA_PATTERN = r"^[0-9]{1,10}(\.[0-9]{1,2})?\z"


def _digits_or_null(c: Column) -> Column:
    return c.isNull() | digits_int(c).isNotNull()


def failed_rule(rows_cols: dict[str, Column] | None = None) -> Column:
    """Name of the first validation rule a row fails, null for valid rows."""
    return (
        F.when(roc_to_date("roc_date").isNull(), F.lit("roc_date: not a real date"))
        .when(~_digits_or_null(F.col("total_price_ntd")), F.lit("total_price_ntd: not an integer"))
        .when(~_digits_or_null(F.col("unit_price_ntd_m2")), F.lit("unit_price_ntd_m2: not an integer"))
        .when(
            ~(F.col("building_area_m2").isNull() | F.col("building_area_m2").rlike(AREA_PATTERN)),
            F.lit("building_area_m2: not a decimal"),
        )
        .when(~floors_valid("total_floors"), F.lit("total_floors: undecodable"))
    )


def typed_rows(valid: DataFrame, cities: DataFrame) -> DataFrame:
    """Typed columns of rows that passed validation."""
    typed = valid.select(
        "file_path",
        "serial_no",
        city_code("file_path").alias("_code"),
        period("file_path").alias("period"),
        roc_to_date("roc_date").alias("deal_date"),
        parse_floors("total_floors").alias("floors"),
        digits_int("total_price_ntd").alias("total_price_ntd"),
        digits_int("unit_price_ntd_m2").alias("unit_price_ntd_m2"),
        F.col("building_area_m2").try_cast("decimal(12,2)").alias("building_area_m2"),
    )
    return with_city(typed, cities, F.col("_code")).select(*TYPED_COLUMNS)


def split_valid(rows: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed valid rows, quarantined raw rows with a reason)`` of a registry table."""
    reason = failed_rule()
    valid = typed_rows(rows.where(reason.isNull()), cities)
    quarantine = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return valid, quarantine


def write_validated(rows: DataFrame, cities: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write the typed table and the quarantine table to new paths.

    Each write scans its own columns of the source again rather than caching
    the whole input; the rule is deterministic, so the two writes partition the
    input exactly.
    """
    valid, quarantine = split_valid(rows, cities)
    valid.write.parquet(valid_path)
    quarantine.write.parquet(quarantine_path)
