"""Which special circumstances of deals occur together, and with which kinds of property."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.operators.upsert import current_rows
from landreg.operators.valuation import noted_reasons
from landreg.tables import written

#: Least share of the noted deals that have a whole pattern, in percent.
COMMON = 1
PROPERTY = {"target": "deal_target", "type": "building_type", "use": "main_use", "zone": "zoning"}


def circumstance_patterns(rows: DataFrame) -> DataFrame:
    """``(items, n_deals, lift)``: sets of two or more items that common shares of the noted deals have in full.

    Items are a deal's reasons (``note=``) and what kind of property it is about; a set
    holds at least one reason. Each deal counts once, by its current row. ``lift`` tells how
    much more often the items meet than if they were spread independently.
    """
    notes = F.transform(noted_reasons(), lambda reason: F.concat(F.lit("note="), reason))
    property_items = F.array_compact(F.array(*(F.concat(F.lit(f"{name}="), F.col(column)) for name, column in PROPERTY.items())))
    deals = written(current_rows(rows).where(F.size(noted_reasons()) > 0).select(F.concat(notes, property_items).alias("items")), "noted-items")
    total = deals.count()
    # A little less than the share, whose product with the number of deals may be rounded up; the exact condition follows.
    mined = FPGrowth(itemsCol="items", minSupport=COMMON / 100 * (1 - 1e-9)).fit(deals).freqItemsets
    sets = written(mined.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") * 100 >= total * COMMON), "noted-sets")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    wanted = sets.where((F.size("items") > 1) & F.exists("items", lambda item: item.startswith("note=")))
    shares = wanted.select("items", "freq", F.explode("items").alias("item")).join(single, "item").groupBy("items", "freq").agg(F.sum(F.ln("share")).alias("together"))
    return shares.select("items", F.col("freq").alias("n_deals"), (F.col("freq") / total / F.exp("together")).alias("lift"))
