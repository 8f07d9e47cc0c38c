"""When the price level of a district shifted: its quarterly prices cut into runs of one level each."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.operators.indices import quarter_name, registered_sales
from landreg.operators.lookup import with_city
from landreg.operators.selection import group_medians

RUNS = 4
SHORTEST = 4


def best_cuts(values: np.ndarray, runs: int = RUNS, shortest: int = SHORTEST) -> list[int]:
    """Where the runs begin and the last one ends, so that values differ least from their run's mean, by squares.

    The least cost of the values from each place on is worked out for one run, then for
    two, and so on. Of equal solutions the one with the earlier first different cut is taken.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))

    def cost(start: int, ends: np.ndarray) -> np.ndarray:
        return squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)

    least = np.array([cost(i, np.array([n]))[0] if n - i >= shortest else np.inf for i in range(n)])
    chosen = []
    for _ in range(runs - 1):
        cuts, costs = np.zeros(n, np.int64), np.full(n, np.inf)
        for i in range(n - 2 * shortest + 1):
            ends = np.arange(i + shortest, n - shortest + 1)
            total = cost(i, ends) + least[ends]
            cuts[i], costs[i] = ends[total.argmin()], total.min()
        least = costs
        chosen.append(cuts)
    places = [0]
    for cuts in reversed(chosen):
        places.append(int(cuts[places[-1]]))
    return [*places, n]


def price_break_points(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``(city, district, run, first_quarter, last_quarter, price_level)`` of districts with prices in enough quarters.

    A district's series is the median unit price of each quarter with sales, compared by
    logarithm. It is cut into ``RUNS`` runs of at least ``SHORTEST`` quarters; the level of
    a run is the exponential of its mean. A series is as long as the register has quarters.
    """
    sold = registered_sales(rows, "district").select(F.struct("code", "district", "tq").alias("quarter"), "price")
    medians = group_medians(sold, "quarter", "price").select("quarter.*", F.ln("median").alias("level"))
    in_time = F.array_sort(F.collect_list(F.struct("tq", "level")))
    series = medians.groupBy("code", "district").agg(in_time.alias("series")).where(F.size("series") >= RUNS * SHORTEST)

    @F.pandas_udf("array<int>")
    def cut(levels: pd.Series) -> pd.Series:
        return levels.map(lambda values: best_cuts(np.asarray(values, float)))

    cuts = series.withColumn("cuts", cut("series.level")).select("*", F.explode(F.sequence(F.lit(1), F.lit(RUNS))).alias("run"))
    start, end = F.element_at("cuts", F.col("run")), F.element_at("cuts", F.col("run") + 1)
    run = cuts.select("code", "district", "run", F.slice("series", start + 1, end - start).alias("held"))
    mean = F.aggregate("held.level", F.lit(0.0), lambda total, level: total + level) / F.size("held")
    named = with_city(run, cities, F.col("code"))
    return named.select(
        "city",
        "district",
        "run",
        quarter_name(F.element_at("held.tq", 1)).alias("first_quarter"),
        quarter_name(F.element_at("held.tq", -1)).alias("last_quarter"),
        F.exp(mean).alias("price_level"),
    )
