"""Grouping deal serial numbers into properties by shared exact address.

Two serials are linked when rows of both carry the same city and the same
address, byte-exact; published ranges (addresses containing ``~``) are not
unique and never link. Properties are the connected components of these links;
a serial with no link is a property of its own, identified by its smallest
serial (by UTF-8 bytes).

Links are never materialised as pairs: every serial of a (city, address) group
is linked to the group's smallest one, found by an aggregation whose partial
(map-side) step absorbs a group holding a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code
from landreg.operators.components import connected_components
from landreg.tables import written


def memberships(rows: DataFrame) -> DataFrame:
    """Distinct ``(serial_no, code, address)``: the city-and-address groups through which a serial can link."""
    linkable = rows.where(F.col("address").isNotNull() & (F.instr("address", "~") == 0))
    return linkable.select("serial_no", F.coalesce(city_code("file_path"), F.lit("")).alias("code"), "address").distinct()


def property_linkage(rows: DataFrame) -> DataFrame:
    """One row per serial: its property id (smallest serial of its component) and the component size."""
    members = written(memberships(rows), "linkage-members")
    shared = members.groupBy("code", "address").agg(F.min("serial_no").alias("first"), F.max("serial_no").alias("last"))
    links = members.join(written(shared.where("first < last"), "linkage-shared"), ["code", "address"]).select("serial_no", "first")
    groups = connected_components(links).toDF("serial_no", "property_id")
    labels = rows.select("serial_no").distinct().join(groups, "serial_no", "left")
    labels = labels.select("serial_no", F.coalesce("property_id", "serial_no").alias("property_id"))
    sizes = labels.groupBy("property_id").agg(F.count(F.lit(1)).cast("long").alias("n_serials"))
    return labels.join(sizes, "property_id").select("serial_no", "property_id", "n_serials")
