"""Approximate statistics and sampling for planning and exploration.

- distinct addresses per city and year with HyperLogLog++ (``approx_count_distinct``),
  whose partial sketches merge map-side, so no address list is ever shuffled;
- unit-price quantiles with Spark's mergeable quantile summaries
  (``percentile_approx``), with rank error at most ``n / accuracy``;
- districts holding a large share of rows, from pre-aggregated counts;
- a reproducible Bernoulli sample of rows, decided row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code, digits_int, period_year
from landreg.operators.lookup import with_city

QUANTILE_LEVELS = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_addresses(rows: DataFrame, cities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct addresses and exact row count per city and registration year."""
    per = rows.groupBy(city_code("file_path").alias("_code"), period_year("file_path").alias("year")).agg(
        F.approx_count_distinct("address", rsd).alias("n_addresses"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return with_city(per, cities, F.col("_code")).select(
        "city", F.col("year").cast("int").alias("year"), "n_addresses", "n_rows"
    )


def approx_unit_price_quantiles(
    rows: DataFrame, cities: DataFrame, levels: tuple[float, ...] = QUANTILE_LEVELS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate unit-price quantiles per city (values are actual unit prices of the city)."""
    priced = rows.select(city_code("file_path").alias("_code"), digits_int("unit_price_ntd_m2").alias("_p")).where(
        F.col("_p") > 0
    )
    named = with_city(priced, cities, F.col("_code"))
    q = named.groupBy("city").agg(
        F.percentile_approx("_p", list(levels), accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in levels]).alias("p"), F.col("_values").alias("value"))
    return q.select("city", F.explode(pairs).alias("_q")).select(
        "city", F.col("_q.p").cast("double").alias("p"), F.col("_q.value").cast("bigint").alias("value")
    )


def district_heavy_hitters(rows: DataFrame, cities: DataFrame, min_share: float = 0.05) -> DataFrame:
    """(city, district) groups holding at least ``min_share`` of all rows, with their row counts.

    Counts are aggregated map-side, so each task ships one small row per group
    however skewed the districts are; the threshold comes from the table's
    row count, a single number.
    """
    per = (
        rows.where(F.col("district").isNotNull())
        .groupBy(city_code("file_path").alias("_code"), "district")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    total = rows.count()
    named = with_city(per, cities, F.col("_code")).groupBy("city", "district").agg(F.sum("est_rows").alias("est_rows"))
    return named.where(F.col("est_rows") >= F.lit(min_share * total)).select(
        "city", "district", F.col("est_rows").cast("bigint").alias("est_rows")
    )


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction``; repeated rows are decided separately.

    Every stratum (city code, period) is sampled at the same rate, so each one
    keeps close to ``fraction`` of its rows. A row is decided by its place in its
    Parquet file, so the same seed over the same files gives the same rows,
    however the scan is split. ``rows`` must come straight from such files.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return rows.where(F.pmod(place, F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))
