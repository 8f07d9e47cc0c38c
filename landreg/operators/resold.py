"""Homes that were sold again soon after they were bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landreg.functions import city_code
from landreg.functions.dates import roc_to_date
from landreg.operators.lookup import with_city
from landreg.operators.ordered import with_previous
from landreg.operators.tower import RESIDENTIAL_USE
from landreg.operators.upsert import current_rows

MOST_DAYS = 730


def quick_resales(rows: DataFrame, cities: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """``(serial_no, bought_serial_no, city, address, days, gain)`` of homes sold again within ``most_days``.

    A home is a city and an exact address; ranges of house numbers are left out. Each of
    its sales is compared with the one directly before it, by date and then serial
    number. ``gain`` is the share by which the price rose. Deals count once, by their
    current row, and need a price above 0 and a real date.
    """
    date = F.when(F.col("roc_date").rlike(r"^[0-9]{6,7}\z"), roc_to_date("roc_date"))
    price = F.when(F.col("total_price_ntd").rlike(r"^[0-9]+\z"), F.col("total_price_ntd").try_cast("double"))
    home = F.col("main_use").rlike(rf"(?U)^\s*{RESIDENTIAL_USE}\s*\z") & (F.instr("address", "~") == 0)
    sold = current_rows(rows).where(home).select("serial_no", city_code("file_path").alias("code"), "address", date.alias("date"), price.alias("price"))
    sales = with_city(sold.where("date is not null and price > 0"), cities, F.col("code")).drop("code")
    following = with_previous(sales, ["city", "address"], ["date", "serial_no"], ["serial_no", "date", "price"])
    days = F.date_diff("date", "prev_date").alias("days")
    gain = (F.col("price") / F.col("prev_price") - 1).alias("gain")
    return following.select("serial_no", F.col("prev_serial_no").alias("bought_serial_no"), "city", "address", days, gain).where(F.col("days") <= most_days)
