"""The floor, date and city decoders as session SQL functions.

``register_functions`` defines ``parse_floors(text) INT``, ``roc_to_iso(text)
STRING`` and ``city_from_tag(tag) STRING`` as SQL functions whose bodies are
plain SQL expressions, so queries calling them are optimised and code-generated
like built-in expressions (no Python worker is involved). The rules are those
of :mod:`landreg.functions.numerals` and :mod:`landreg.functions.dates`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landreg.functions.numerals import CHINESE_DIGITS, FULL_WIDTH_DIGITS


def _digit(ch: str) -> str:
    return f"(CASE WHEN length({ch}) = 1 THEN instr('{CHINESE_DIGITS}', {ch}) ELSE 0 END)"


def parse_floors_sql(t: str = "t") -> str:
    s = f"translate({t}, '層零', '')"
    hi = f"instr({s}, '百')"
    ti = f"instr({s}, '十')"
    hd = _digit(f"(CASE WHEN {hi} > 1 THEN substring({s}, {hi} - 1, 1) ELSE '' END)")
    td = _digit(f"(CASE WHEN {ti} > 1 THEN substring({s}, {ti} - 1, 1) ELSE '' END)")
    ld = _digit(f"substring({s}, -1, 1)")
    return (
        f"CASE WHEN {t} IS NULL THEN 1 "
        f"WHEN {s} RLIKE '^[0-9{FULL_WIDTH_DIGITS}]+\\\\z' "
        f"THEN try_cast(translate({s}, '{FULL_WIDTH_DIGITS}', '0123456789') AS INT) "
        f"WHEN {hi} > 0 AND {hd} = 0 THEN CAST(NULL AS INT) "
        f"ELSE CAST((CASE WHEN {hi} > 0 THEN {hd} * 100 ELSE 0 END) "
        f"+ (CASE WHEN {ti} > 0 THEN (CASE WHEN {td} > 0 THEN {td} ELSE 1 END) * 10 ELSE 0 END) "
        f"+ {ld} AS INT) END"
    )


def roc_to_iso_sql(t: str = "t") -> str:
    y = f"substring({t}, 1, length({t}) - 4)"
    return (
        f"CASE WHEN length({t}) > 4 AND {y} RLIKE '^[0-9]+\\\\z' "
        f"THEN concat(CAST(CAST(try_cast({y} AS DECIMAL(38,0)) + 1911 AS DECIMAL(38,0)) AS STRING), "
        f"'-', substring({t}, -4, 2), '-', substring({t}, -2, 2)) END"
    )


def register_functions(spark: SparkSession, cities: DataFrame) -> None:
    """Define the three decoders as temporary SQL functions of the session.

    ``city_from_tag`` looks its code up in the city table, which the session then
    knows as the view ``registry_city_codes``; queries plan it as a join.
    """
    cities.createOrReplaceTempView("registry_city_codes")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION parse_floors(t STRING) RETURNS INT RETURN {parse_floors_sql()}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION roc_to_iso(t STRING) RETURNS STRING RETURN {roc_to_iso_sql()}")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION city_from_tag(tag STRING) RETURNS STRING RETURN "
        "(SELECT max(city_name) FROM registry_city_codes WHERE city_code = try_element_at(split(tag, '_'), 3))"
    )


# The tower query as one SQL statement over a table ``deal_rows``, using the
# registered decoders. The source tag is built from the path as the job stamps
# it. A row's position is the number of rows in cities before its own, plus the
# rows of earlier dates in its city, plus its number within its (city, date)
# group; each window runs over one row per city, one row per date of a city, or
# one (city, date) group, so no window gathers the whole result in one task.
TOWER_DEALS_SPARK_SQL = """
WITH tagged AS (
    SELECT
        concat_ws('_',
            translate(substring_index(substring_index(translate(file_path, '\\\\', '/'), '/', -2), '/', 1), 'S', '_'),
            substring_index(substring_index(translate(file_path, '\\\\', '/'), '/', -1), '_', 1),
            substring(substring_index(substring_index(translate(file_path, '\\\\', '/'), '/', -1), '.', 1), -1, 1)
        ) AS source_tag,
        roc_date, building_type, district
    FROM {deal_rows}
    WHERE main_use = '住家用' AND startswith(building_type, '住宅大樓') AND parse_floors(total_floors) >= 13
),
flat AS (
    SELECT DISTINCT city_from_tag(source_tag) AS city, roc_to_iso(roc_date) AS date,
        building_type AS type, district
    FROM tagged
),
per_date AS (SELECT city, date, count(*) AS n FROM flat GROUP BY city, date),
per_city AS (SELECT city, sum(n) AS n FROM per_date GROUP BY city),
city_offsets AS (
    SELECT city, coalesce(sum(n) OVER (
        ORDER BY city DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS city_off
    FROM per_city
),
date_offsets AS (
    SELECT city, date, coalesce(sum(n) OVER (
        PARTITION BY city ORDER BY date DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS date_off
    FROM per_date
),
numbered AS (
    SELECT city, date, type, district,
        row_number() OVER (PARTITION BY city, date ORDER BY type ASC NULLS FIRST, district ASC NULLS FIRST) AS rn
    FROM flat
)
SELECT CAST(c.city_off + d.date_off + r.rn AS BIGINT) AS pos, r.city, r.date, r.type, r.district
FROM numbered r
JOIN date_offsets d ON r.city <=> d.city AND r.date <=> d.date
JOIN city_offsets c ON r.city <=> c.city
"""
