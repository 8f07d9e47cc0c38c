"""Replacing stored files by newly downloaded ones. All rows are made up for the test."""

from __future__ import annotations

from landreg.plans import refresh


def test_refresh_replaces_whole_files_once(spark, scratch):
    columns = "file_path string, roc_date string, total_floors string, building_type string, district string, main_use string, note string"

    def tower(path: str, district: str | None) -> tuple:
        return path, "1080101", "20", "住宅大樓", district, "住家用", None

    stored = [tower("data/b/108S1/A_lvr_land_A.csv", d) for d in ("甲區", "甲區", None)]
    stored += [tower("data/b/108S1/B_lvr_land_A.csv", "乙區"), tower("data/b/108S2/A_lvr_land_A.csv", "丙區"), tower("data/b/108S3/A_lvr_land_A.csv", "丁區")]
    fresh = [tower("landing/b/108S1/A_lvr_land_A.csv", None), tower("landing/b/108S4/A_lvr_land_A.csv", "新區")]
    sizes = {"108S1/A": 9, "108S4/A": 9, "108S2/A": 0, "108S3/A": 5}
    store, downloaded = spark.createDataFrame(stored, columns), spark.createDataFrame(fresh, columns).drop("note")
    files = spark.createDataFrame([(f"landing/b/{k}_lvr_land_A.csv", v) for k, v in sizes.items()], "file_path string, size_bytes long")
    cities = spark.createDataFrame([("A", "甲市"), ("B", "乙市")], "city_code string, city_name string")

    first = refresh.run_refresh(store, files, downloaded, cities, f"{scratch}/one").collect()
    assert sorted((r.city, r.district, r.change) for r in first) == [("甲市", "丁區", "removed"), ("甲市", "新區", "added"), ("甲市", "甲區", "removed")]
    renewed = spark.read.parquet(f"{scratch}/one")
    assert renewed.columns == store.columns and renewed.count() == 4
    assert refresh.run_refresh(renewed, files, downloaded, cities, f"{scratch}/two").isEmpty()
