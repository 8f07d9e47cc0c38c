"""Quarterly price index per city from repeated sales of the same property.

A property is a city and an exact address (published ranges with ``~`` are
not unique addresses). Each deal counts once, in its latest registered version,
with its unit price and the quarter of its transaction date. Consecutive sales
of a property give pairs; the log price ratio of a pair is modelled as the
index change between its two quarters (the repeat-sales method):

    log(p1 / p0) = b[q1] - b[q0] + noise,   b[first quarter] = 0.

The least-squares normal equations ``XᵀX b = Xᵀy`` are sums over pairs, so they
are aggregated by Spark into one small matrix per city (quarters × quarters);
each city's system is then solved in its own task. The price index is ``100·exp(b)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code, digits_int, period_index, roc_month, roc_year
from landreg.operators.lookup import with_city
from landreg.operators.ordered import with_previous


def registered_sales(rows: DataFrame, *columns: str) -> DataFrame:
    """One sale per serial number, in its latest registered version, if it has a transaction quarter and a unit price.

    ``columns`` are kept; ``code`` is the city's, ``tq`` numbers the quarter of the transaction (four times the
    ROC year, plus 0 to 3) and ``price`` is the unit price.
    """
    tq = F.try_add(F.try_multiply(roc_year("roc_date").try_cast("bigint"), F.lit(4)), ((roc_month("roc_date") - 1) / 3).cast("bigint"))
    price = digits_int("unit_price_ntd_m2")
    sale = F.struct(city_code("file_path").alias("code"), tq.alias("tq"), price.alias("price"), *columns)
    version = F.struct(period_index("file_path"), price, *columns, tq)
    latest = rows.groupBy("serial_no").agg(F.max_by(sale, version).alias("s"))
    return latest.select("serial_no", "s.*").where(F.col("tq").isNotNull() & (F.col("price") > 0))


def sales(rows: DataFrame) -> DataFrame:
    """Registered sales of a property with an exact address."""
    found = registered_sales(rows, "address").where(F.col("address").isNotNull() & (F.instr("address", "~") == 0))
    return found.select("serial_no", "code", "address", "tq", "price")


def quarter_name(tq: Column) -> Column:
    """The name of a numbered quarter, such as 108S1."""
    return F.concat(F.floor(tq / 4).cast("string"), F.lit("S"), (F.pmod(tq, F.lit(4)) + 1).cast("string"))


def sale_pairs(s: DataFrame) -> DataFrame:
    """Consecutive sales of each property in different quarters: ``(code, q0, q1, r = log(p1/p0))``."""
    prev = with_previous(s, ["code", "address"], ["tq", "serial_no"], ["tq", "price"])
    pairs = prev.where(F.col("prev_tq").isNotNull() & (F.col("tq") > F.col("prev_tq")))
    return pairs.select(
        "code",
        F.col("prev_tq").alias("q0"),
        F.col("tq").alias("q1"),
        F.log(F.col("price") / F.col("prev_price")).alias("r"),
    )


def normal_equations(pairs: DataFrame) -> DataFrame:
    """Entries ``(code, i, j, v)`` of XᵀX (``j >= 0``) and Xᵀy (``j = -1``), summed over pairs."""
    terms = F.array(
        F.struct(F.col("q1").alias("i"), F.col("q1").alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.col("q0").alias("i"), F.col("q0").alias("j"), F.lit(1.0).alias("v")),
        F.struct(F.col("q1").alias("i"), F.col("q0").alias("j"), F.lit(-1.0).alias("v")),
        F.struct(F.col("q0").alias("i"), F.col("q1").alias("j"), F.lit(-1.0).alias("v")),
        F.struct(F.col("q1").alias("i"), F.lit(-1).cast("bigint").alias("j"), F.col("r").alias("v")),
        F.struct(F.col("q0").alias("i"), F.lit(-1).cast("bigint").alias("j"), (-F.col("r")).alias("v")),
    )
    return (
        pairs.select("code", F.explode(terms).alias("t"))
        .groupBy("code", F.col("t.i").alias("i"), F.col("t.j").alias("j"))
        .agg(F.sum("t.v").alias("v"))
    )


def repeat_sales_index(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``(city, year, quarter, price_index, n_pairs)``: the city's price index, 100 in its first quarter with pairs.

    A quarter that no chain of pairs connects with the first one has no index.
    """

    def _solve(key, pdf):
        """Solve one city's repeat-sales system on an executor (quarters × quarters).

        Defined here so it ships by value, needing nothing from this package.
        """
        import numpy as np
        import pandas as pd

        code = key[0]
        qs = sorted(set(pdf["i"]).union(set(pdf.loc[pdf["j"] >= 0, "j"])))
        pos = {q: k for k, q in enumerate(qs)}
        n = len(qs)
        xtx = np.zeros((n, n))
        xty = np.zeros(n)
        for i, j, v in zip(pdf["i"], pdf["j"], pdf["v"]):
            if j < 0:
                xty[pos[i]] += v
            else:
                xtx[pos[i], pos[j]] += v
        counts = np.diag(xtx).copy()
        beta = np.zeros(n)
        if n > 1:
            sub = xtx[1:, 1:] + 1e-9 * np.eye(n - 1)
            beta[1:] = np.linalg.lstsq(sub, xty[1:], rcond=None)[0]
        reached = np.arange(n) == 0
        while (grown := reached | (xtx[:, reached] != 0).any(axis=1)).sum() > reached.sum():
            reached = grown
        beta[~reached] = np.nan
        return pd.DataFrame(
            {
                "code": code,
                "q": qs,
                "price_index": 100.0 * np.exp(beta),
                "n_pairs": counts.astype("int64"),
            }
        )

    eq = normal_equations(sale_pairs(sales(rows)))
    solved = eq.groupBy("code").applyInPandas(
        _solve, "code string, q long, price_index double, n_pairs long"
    )
    named = with_city(solved, cities, F.col("code"))
    return named.select(
        "city",
        ((F.col("q") / 4).cast("int") + 1911).alias("year"),
        ((F.col("q") % 4) + 1).cast("int").alias("quarter"),
        F.nanvl("price_index", F.lit(None).cast("double")).alias("price_index"),
        "n_pairs",
    )


def hedonic_price_index(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """``(city, quarter, n_sales, index)``: prices of like homes, 100 in the city's quarter with the most sales.

    Per city the log unit price of a sale is modelled as the sum of a level of its
    quarter, one of its district, one of its building type, and the log of its floor
    area times a factor. The squares of all these but the quarters' levels are added to
    the squared errors, so that there is always one solution.

    Sales that share quarter, district and type enter the equations only by sums. Spark
    adds those up, and one small system per city is solved in its own task.
    """
    area = F.when(F.col("building_area_m2").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("building_area_m2").try_cast("double"))
    sold = registered_sales(rows, "district", "building_type", "building_area_m2").withColumn("area", area).where("area > 0").select("code", "tq", "district", "building_type", F.ln("area").alias("x"), F.ln("price").alias("y"))
    sums = {"n": F.lit(1.0), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}
    cells = sold.groupBy("code", "tq", "district", "building_type").agg(*(F.sum(value).alias(f"sum_{name}") for name, value in sums.items()))

    def solve(cells):
        """The index of one city. Defined here so that it is shipped by value."""
        import numpy as np
        import pandas as pd

        quarters = np.sort(cells["tq"].unique())
        places, width = [np.searchsorted(quarters, cells["tq"])], len(quarters)
        for column in ("district", "building_type"):
            codes, names = pd.factorize(cells[column], use_na_sentinel=False)
            places.append(codes + width)
            width += len(names)
        n, x, y, xx, xy = (cells[f"sum_{name}"].to_numpy() for name in ("n", "x", "y", "xx", "xy"))
        left, right = np.zeros((width + 1, width + 1)), np.zeros(width + 1)
        for rows in places:
            for columns in places:
                np.add.at(left, (rows, columns), n)
            np.add.at(left[:, width], rows, x)
            np.add.at(left[width], rows, x)
            np.add.at(right, rows, y)
        left[width, width], right[width] = xx.sum(), xy.sum()
        left[np.arange(len(quarters), width + 1), np.arange(len(quarters), width + 1)] += 1
        levels = np.linalg.solve(left, right)[: len(quarters)]
        sales = np.bincount(places[0], n)
        return pd.DataFrame({"code": cells["code"].iloc[0], "tq": quarters, "n_sales": sales.astype(np.int64), "index": 100 * np.exp(levels - levels[sales.argmax()])})

    solved = cells.groupBy("code").applyInPandas(solve, "code string, tq long, n_sales long, index double")
    return with_city(solved, cities, F.col("code")).select("city", quarter_name(F.col("tq")).alias("quarter"), "n_sales", "index")
