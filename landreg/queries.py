"""Every job of the library as a function of ``(spark, root)``.

``root`` is a folder holding the registry tables as ``<name>.parquet``. Each
function reads only the tables it needs and returns a lazy DataFrame; nothing
is collected. A DuckDB SQL statement of what a query returns, where one can be
stated in SQL, lives in ``landreg/sql/<name>.sql`` and is used by the tests.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landreg.functions.paths import last_two_segments
from landreg.functions.sql import TOWER_DEALS_SPARK_SQL, register_functions
from landreg.functions.paths import file_kind
from landreg.operators import breaks as bk
from landreg.operators import history as hs
from landreg.operators import indices as ix
from landreg.operators import linkage as lk
from landreg.operators import patterns as pt
from landreg.operators import quality as ql
from landreg.operators import reports as rp
from landreg.operators import resold as rs
from landreg.operators import selection as se
from landreg.operators import sketches as sk
from landreg.operators import spellings as sp
from landreg.operators import tower as tw
from landreg.operators import upsert as up
from landreg.operators import valuation as vl
from landreg.plans import address_summaries as su
from landreg.plans import etl
from landreg.plans import price_view as pv
from landreg.plans import refresh as rf
from landreg.plans import register as rg
from landreg.plans import release as rl
from landreg.sources import archives as ar
from landreg.sources import lines as ln
from landreg.sources import listing as ls
from landreg.tables import load, scratch_path


def sql_text(name: str) -> str:
    """The DuckDB SQL statement ``landreg/sql/<name>.sql`` of what query ``name`` returns."""
    return resources.files("landreg").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def tower_deals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct residential tower deals with their position in city/date-descending order."""
    return tw.tower_deals(load(spark, root, "deal_rows"), load(spark, root, "city_codes"))


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "deal_rows")


def _cities(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "city_codes")


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return tw.distinct_tower_rows(_rows(spark, root), _cities(spark, root))


def floor_text_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct floor-count text decoded, with its frequency."""
    return rp.floor_text_decode(_rows(spark, root))


def roc_date_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct ROC date text converted to ISO text, flagging impossible dates."""
    return rp.roc_date_decode(_rows(spark, root))


def source_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tag, city code and city of every source file, as the job stamps its rows."""
    return rp.source_tags(_rows(spark, root), _cities(spark, root))


def tower_events_by_city_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tower events per city and transaction quarter."""
    return rp.tower_events_by_city_quarter(_flat(spark, root))


def deal_volume_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Load report: rows, distinct deals and summed prices per period, city and file kind."""
    return rp.deal_volume_by_file(_rows(spark, root), _cities(spark, root))


def unit_price_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Average and median residential unit price per city and district."""
    return rp.unit_price_by_district(_rows(spark, root), _cities(spark, root))


def yoy_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Median residential unit price per city and year with its year-on-year change."""
    return rp.yoy_unit_price(_rows(spark, root), _cities(spark, root))


def rolling_deal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct deals per city and registration quarter with a trailing four-quarter total."""
    return rp.rolling_deal_counts(_rows(spark, root), _cities(spark, root))


def registration_lag(spark: SparkSession, root: str) -> DataFrame:
    """Quarters between transaction and registration, distributed per city."""
    return rp.registration_lag(_rows(spark, root), _cities(spark, root))


def late_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Deals registered two or more quarters after their transaction."""
    return rp.late_registrations(_rows(spark, root))


def duplicate_deal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows occurring more than once with identical values, with copy counts."""
    return rp.duplicate_deal_rows(_rows(spark, root))


def serial_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Deals registered in more than one version, with their period and price span."""
    return rp.serial_revisions(_rows(spark, root))


def presale_projects(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, cancellations and price range per presale project."""
    return rp.presale_projects(_rows(spark, root), _cities(spark, root))


def presale_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled presale deals with the cancellation date in the Gregorian calendar."""
    return rp.presale_cancellations(_rows(spark, root))


def parking_totals(spark: SparkSession, root: str) -> DataFrame:
    """Parking spaces and summed parking price per deal."""
    return rp.parking_totals(load(spark, root, "deal_parking"), _rows(spark, root))


def parking_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Parking detail rows whose deal serial number matches no deal row."""
    return rp.parking_orphans(load(spark, root, "deal_parking"), _rows(spark, root))


def building_age_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Average and maximum building age at transaction per city and building type."""
    return rp.building_age_at_sale(_rows(spark, root), _cities(spark, root))


def floor_band_mix(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per city and band of building height."""
    return rp.floor_band_mix(_rows(spark, root), _cities(spark, root))


def tallest_floor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Top five floor counts per city with their row counts."""
    return rp.tallest_floor_counts(_rows(spark, root), _cities(spark, root))


def top_districts_towers(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the three districts with the most distinct tower events, ties included."""
    return rp.top_districts_towers(_flat(spark, root))


def room_layout_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of residential deals by number of rooms per city."""
    return rp.room_layout_mix(_rows(spark, root), _cities(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Deals priced far outside their district's interquartile range."""
    return rp.price_outliers(_rows(spark, root), _cities(spark, root))


def column_quality(spark: SparkSession, root: str) -> DataFrame:
    """Null and blank counts per source file and column."""
    return rp.column_quality(_rows(spark, root))


def district_variants(spark: SparkSession, root: str) -> DataFrame:
    """District names that differ only by surrounding white space."""
    return rp.district_variants(_rows(spark, root), _cities(spark, root))


def deal_units_decode(spark: SparkSession, root: str) -> DataFrame:
    """Land, building and parking counts of each distinct transaction-pieces text."""
    return rp.deal_units_decode(_rows(spark, root))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "deal_lines")


def drop_banner_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of landing files without each file's first line and its repeats."""
    return ln.drop_banner(_lines(spark, root))


def parse_deal_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of landing files as field maps named by each file's own header.

    The parsed rows are written as a Parquet table partitioned by period folder
    below the session's checkpoint root, and read back from there.
    """
    path = scratch_path(spark, "parsed-lines")
    ln.write_parsed(ln.parse_lines(_lines(spark, root)), path)
    return spark.read.parquet(path).select("file_path", "line_no", "fields")


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header layouts of landing files, to catch layout drift."""
    return ln.header_layouts(_lines(spark, root))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return ln.malformed_lines(_lines(spark, root))


def union_by_position(spark: SparkSession, root: str) -> DataFrame:
    """All data lines combined by column position under the first file's names."""
    return ln.union_by_position(_lines(spark, root))


def list_deal_files(spark: SparkSession, root: str) -> DataFrame:
    """Files a run would read, empty ones included, with their sizes."""
    return ls.list_deal_files(load(spark, root, "deal_files"))


def nonempty_deal_files(spark: SparkSession, root: str) -> DataFrame:
    """Files a run would read, without zero-byte files."""
    return ls.nonempty_deal_files(load(spark, root, "deal_files"))


def tower_deals_sql(spark: SparkSession, root: str) -> DataFrame:
    """The tower query as one SQL statement calling the registered decoder functions."""
    register_functions(spark, _cities(spark, root))
    return spark.sql(TOWER_DEALS_SPARK_SQL, deal_rows=_rows(spark, root))


def archives_to_city_json(spark: SparkSession, root: str) -> DataFrame:
    """Extract the quarterly ZIP archives in the cluster and run the CSV-to-JSON job on their members.

    Both JSON array files are written below the session's checkpoint root; the
    returned documents are read back from them.
    """
    archives = load(spark, root, "deal_archives").select("archive_path", "content")
    out = scratch_path(spark, "city-json")
    return etl.run_archives_to_json(spark, archives, _cities(spark, root), out).documents


def unzip_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every downloaded ZIP archive, with its bytes."""
    return ar.zip_members(load(spark, root, "deal_archives")).select(
        "archive_path", "member", "period", "n_bytes", "content"
    )


def typed_deals_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Typed, validated deal rows; failing rows go unchanged to a quarantine table with a reason.

    Both tables are written below the session's checkpoint root; the typed
    table is returned as read back.
    """
    base = scratch_path(spark, "validated")
    ql.write_validated(_rows(spark, root), _cities(spark, root), f"{base}/typed", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/typed")


def deals_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current version per serial number: the presale files are upserted into an empty table, then the sale files."""
    rows = _rows(spark, root)
    kind = file_kind("file_path")
    state = scratch_path(spark, "current-deals")
    up.upsert(rows.where(kind == "B"), state)
    up.upsert(rows.where(~(kind == "B") | kind.isNull()), state)
    return up.current_deals(*up.read_state(spark, state))


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct addresses traded per city and registration year."""
    return sk.approx_distinct_addresses(_rows(spark, root), _cities(spark, root))


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of unit price per city."""
    return sk.approx_unit_price_quantiles(_rows(spark, root), _cities(spark, root))


def district_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Districts holding at least five percent of all deal rows, to plan for skew."""
    return sk.district_heavy_hitters(_rows(spark, root), _cities(spark, root))


def stratified_deal_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible one-percent sample of deal rows, at the same rate in every city and period."""
    return sk.stratified_sample(_rows(spark, root), fraction, seed).select(
        "file_path", "serial_no", "roc_date", "total_price_ntd"
    )


def property_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Serial numbers grouped into properties by shared exact address."""
    return lk.property_linkage(_rows(spark, root))


def resales(spark: SparkSession, root: str) -> DataFrame:
    """Deals of units that change hands several times, with null for the registry columns they lack."""
    columns = _rows(spark, root).columns
    rows = load(spark, root, "resale_rows")
    return rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in columns))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly price index per city from repeated sales of the same property, over all deals and resales."""
    return ix.repeat_sales_index(_rows(spark, root).union(resales(spark, root)), _cities(spark, root))


def presale_premium(spark: SparkSession, root: str) -> DataFrame:
    """Presale against sale median unit price of residential deals per city and year."""
    return rp.presale_premium(_rows(spark, root), _cities(spark, root))


def tower_share_by_city_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of residential rows that pass the tower filter, per city and registration year."""
    return rp.tower_share_by_city_year(_rows(spark, root), _cities(spark, root))


def deal_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each deal with the quarters in which it held.

    The presale files are added to an empty history, then the sale files, which
    take their places between them.
    """
    rows = _rows(spark, root)
    presale = F.coalesce(file_kind("file_path") == "B", F.lit(False))
    path = scratch_path(spark, "deal-history")
    hs.add_files(rows.where(presale), path)
    hs.add_files(rows.where(~presale), path)
    return hs.read_history(spark, path)


def comparable_sales(spark: SparkSession, root: str) -> DataFrame:
    """Homes sold in the latest year, valued from the five most similar sales of the year before."""
    return vl.comparable_sales(_rows(spark, root), _cities(spark, root))


def special_trade_discount(spark: SparkSession, root: str) -> DataFrame:
    """How far prices of deals with a noted circumstance lie from ordinary deals."""
    return vl.special_trade_discount(_rows(spark, root), _cities(spark, root))


def redownload_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Tower events that change when newly downloaded files replace their stored versions.

    The new store is written below the checkpoint root.
    """
    downloaded = ln.registry_columns(ln.parse_lines(_lines(spark, root)))
    files = load(spark, root, "deal_files")
    return rf.run_refresh(_rows(spark, root), files, downloaded, _cities(spark, root), scratch_path(spark, "refreshed-deals"))


def exact_group_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median prices of the market, of each city and of each building type in a city."""
    return se.exact_group_medians(_rows(spark, root), _cities(spark, root))


def address_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of street addresses that are probably one address written in two ways."""
    return sp.address_spellings(_rows(spark, root), _cities(spark, root))


def district_price_view(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of district prices after a download replaced and added files.

    The table is created and updated below the checkpoint root.
    """
    path = scratch_path(spark, "district-prices")
    pv.create_price_view(_rows(spark, root), _cities(spark, root), path)
    downloaded = ln.registry_columns(ln.parse_lines(_lines(spark, root)))
    return pv.update_price_view(load(spark, root, "deal_files"), downloaded, _cities(spark, root), path, 1)


def strict_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Files with deals that would stop a strict run of the tower job, and their faults."""
    return tw.undecodable_deals(_rows(spark, root), _cities(spark, root))


def quarter_sketch_store(spark: SparkSession, root: str) -> DataFrame:
    """Different addresses traded in every span of quarters, from summaries stored below the checkpoint root."""
    path = scratch_path(spark, "address-summaries")
    su.store_summaries(_rows(spark, root), _cities(spark, root), path)
    return su.addresses_by_span(spark, path)


def hedonic_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly price index per city over all deals and resales, corrected for what was sold."""
    return ix.hedonic_price_index(_rows(spark, root).union(resales(spark, root)), _cities(spark, root))


def price_break_points(spark: SparkSession, root: str) -> DataFrame:
    """When the price level of each district shifted, over all deals and resales."""
    return bk.price_break_points(_rows(spark, root).union(resales(spark, root)), _cities(spark, root))


def circumstance_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Special circumstances that occur together, and the kinds of property they go with."""
    return pt.circumstance_patterns(_rows(spark, root))


def full_register_build(spark: SparkSession, root: str) -> DataFrame:
    """The current deal register from stored rows, landing files and ZIP archives, each file in its newest version.

    The register and a report of the versions used, replaced, empty or broken are written below the checkpoint root.
    """
    files, archives = load(spark, root, "deal_files"), load(spark, root, "deal_archives")
    return rg.build_register(_rows(spark, root), files, _lines(spark, root), archives, scratch_path(spark, "register"))[0]


def anonymous_release(spark: SparkSession, root: str) -> DataFrame:
    """Deal prices by road or district, each standing for at least five deals of its city and year.

    The release and its number of deals per level are written below the checkpoint root.
    """
    return rl.publish_release(_rows(spark, root), _cities(spark, root), scratch_path(spark, "release"))[0]


def quick_resales(spark: SparkSession, root: str) -> DataFrame:
    """Homes sold again within two years, with the gain."""
    return rs.quick_resales(load(spark, root, "resale_rows"), _cities(spark, root))
