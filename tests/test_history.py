"""The version history of deals, and comparable sales on small tables. All rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from landreg.functions import period_year
from landreg.operators import history, upsert, valuation
from tests.helpers import as_bag

COLUMNS = "file_path string, serial_no string, roc_date string, total_price_ntd string, unit_price_ntd_m2 string, note string"


def deal(period: str, serial: str, price: str) -> tuple:
    return f"data/b/{period}/A_lvr_land_A.csv", serial, "1080101", price, price, None


def test_late_quarters_take_their_place(spark, scratch):
    quarters = [
        [deal("108S1", "S1", "10"), deal("108S1", "S2", "5")],
        [deal("109S2", "S1", "30")],
        [deal("108S4", "S1", "20"), deal("108S4", "S1", "19")],
        [deal("109S2", "S1", "30")],
    ]
    for rows in quarters:
        history.add_files(spark.createDataFrame(rows, COLUMNS), scratch + "/history")
    held = history.read_history(spark, scratch + "/history")
    assert sorted((r.serial_no, r.valid_from, r.valid_to or "", r.total_price_ntd) for r in held.collect()) == [
        ("S1", "108S1", "108S4", "10"),
        ("S1", "108S4", "109S2", "20"),
        ("S1", "109S2", "", "30"),
        ("S2", "108S1", "", "5"),
    ]
    register = {q: sorted((r.serial_no, r.total_price_ntd) for r in history.as_of(held, q).collect()) for q in ("107S4", "109S1", "110S1")}
    assert register == {"107S4": [], "109S1": [("S1", "20"), ("S2", "5")], "110S1": [("S1", "30"), ("S2", "5")]}


def test_versions_are_stored_as_plain_rows(spark):
    """Each version is kept once, without a ranking beside it that repeats its values."""
    rows = spark.createDataFrame([deal("108S1", "S1", "9"), deal("108S1", "S1", "10"), deal("108S2", "S1", "8")], COLUMNS)
    stored = history.versions(rows)
    assert stored.columns == [*rows.columns, "quarter"]
    assert sorted(tuple(r)[:-1] for r in stored.collect()) == [deal("108S1", "S1", "10"), deal("108S2", "S1", "8")]


def test_history_is_read_with_one_shuffle(spark, scratch):
    """Stored versions gather by serial number once and are sorted once, to rank them and to find each version's end."""
    history.add_files(spark.createDataFrame([deal("108S1", "S1", "9"), deal("108S2", "S1", "8")], COLUMNS), f"{scratch}/history")
    plan = history.read_history(spark, f"{scratch}/history")._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (1, 1)


def test_prices_of_any_length_rank_as_numbers(spark):
    rows = spark.createDataFrame([deal("108S1", "S1", "9"), deal("108S1", "S1", "1" + "0" * 20), deal("108S1", "S1", "?")], COLUMNS)
    assert [r.total_price_ntd for r in upsert.current_rows(rows).collect()] == ["1" + "0" * 20]


def test_comparables_of_crowded_areas(spark):
    def home(year: int, serial: str, area: str, price: str) -> tuple:
        return f"data/b/{year}S1/A_lvr_land_A.csv", serial, None, "套房", "住家用", area, price, price, None

    columns = "file_path string, serial_no string, district string, building_type string, main_use string, building_area_m2 string, unit_price_ntd_m2 string, total_price_ntd string, note string"
    crowd = [home(109, f"C{i:02}", "30.00", str(100 + i)) for i in range(20)]
    rows = [*crowd, home(109, "D1", "30.02", "7"), home(109, "D2", "29.99", "9"), home(110, "S1", "30.01", "1"), home(110, "S2", "29.99", "1")]
    cities = spark.createDataFrame([("A", "甲市")], "city_code string, city_name string")
    got = {r.serial_no: (r.comparables, r.estimate) for r in valuation.comparable_sales(spark.createDataFrame(rows, columns), cities).collect()}
    assert got == {"S1": (["C00", "C01", "C02", "C03", "C04"], 102.0), "S2": (["D2", "C00", "C01", "C02", "C03"], 101.0)}


def test_other_years_only_outrank(spark):
    """To find the current deals of some years, values from other years' files are dropped early unless they decide which row is current."""
    columns = "file_path string, serial_no string, district string, total_price_ntd string, note string, cancellation string"
    periods = ["108S4", "108S5", "109S1", "109S2", "109", "110S1", "111S1", "x"]  # 108S5 ranks as 109S1 does
    deals = [(f"b/{p}/A.csv", district, price, note, "c") for p in periods for district in ("d", None) for price in ("1", "2", None) for note in ("n", None)]
    rows = spark.createDataFrame([(path, f"S{k}", *rest) for k in range(300) for path, *rest in (deals[k * i % len(deals)] for i in (1, 5, 7))], columns)
    asked = period_year("file_path").isin(109, 110)
    lean = valuation.values_of_years(rows, 109, 110)
    assert lean.columns == rows.columns
    assert as_bag(upsert.current_rows(lean).where(asked).collect()) == as_bag(upsert.current_rows(rows).where(asked).collect())
    others = lean.where(~F.coalesce(asked, F.lit(False)))
    assert others.count() > 0 and others.where("district is not null or cancellation is not null").isEmpty()
