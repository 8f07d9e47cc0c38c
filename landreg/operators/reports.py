"""Load and market reports over registry rows.

All reports are hash aggregates with map-side partial aggregation, so a hot
key (a district or city holding a third of all rows) only ever costs one
pre-aggregated row per task. Where a report counts "rows identical in all
columns once", the exact duplicates are removed first; a digest stands for the
whole row there, so long notes aren't shuffled. Small per-group results (one row per city, district or period)
are joined back; the planner broadcasts them once their size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landreg.functions import (
    city_code,
    digits_int,
    file_kind,
    floors_valid,
    gregorian_year,
    labelled_count,
    parse_floors,
    period,
    period_index,
    period_quarter,
    period_year,
    roc_month,
    roc_to_iso,
    roc_year,
    source_tag,
)
from landreg.functions.text import is_blank, row_digest
from landreg.operators.lookup import with_city
from landreg.operators.tower import RESIDENTIAL_USE

# Lower bounds of the building-height bands, in floors.
FLOOR_BANDS = (0, 1, 6, 11, 13, 21, 31)


def distinct_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """The given columns of ``rows``, with rows that are equal in every column of the table taken once."""
    return rows.select(row_digest(rows.columns).alias("_row"), *columns).distinct().drop("_row")


def with_file_city(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows with ``city``: the city name of the code before the first '_' of the file name."""
    return with_city(rows, cities, city_code("file_path"))


def residential_priced(rows: DataFrame) -> DataFrame:
    """Distinct residential rows with a positive unit price, as ``unit_price`` BIGINT."""
    homes = rows.where((F.col("main_use") == F.lit(RESIDENTIAL_USE)) & (digits_int("unit_price_ntd_m2") > 0))
    once = distinct_rows(homes, "file_path", "district", "roc_date", "unit_price_ntd_m2")
    return once.withColumn("unit_price", digits_int("unit_price_ntd_m2"))


def floor_text_decode(rows: DataFrame) -> DataFrame:
    """Each distinct floor-count text with its decoded floors, validity and row count.

    The text is aggregated first and decoded once per distinct value.
    """
    counts = rows.groupBy("total_floors").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "total_floors",
        parse_floors("total_floors").alias("floors"),
        floors_valid("total_floors").alias("valid"),
        "n",
    )


def roc_date_decode(rows: DataFrame) -> DataFrame:
    """Each distinct ROC date text with its ISO text, whether that is a real date, and its row count."""
    from landreg.functions import is_real_date

    counts = rows.groupBy("roc_date").agg(F.count(F.lit(1)).alias("n"))
    iso = roc_to_iso("roc_date")
    return counts.select("roc_date", iso.alias("iso"), is_real_date(iso).alias("real_date"), "n")


def source_tags(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Each source file with its tag, city code, city and row count."""
    files = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"))
    tagged = files.select(
        "file_path",
        source_tag("file_path").alias("source_tag"),
        F.substring(F.substring_index(F.translate("file_path", "\\", "/"), "/", -1), 1, 1).alias("city_code"),
        "n_rows",
    )
    return with_city(tagged, cities, F.col("city_code")).select(
        "file_path", "source_tag", "city_code", "city", "n_rows"
    )


def tower_events_by_city_quarter(flat: DataFrame) -> DataFrame:
    """Distinct tower events per city, transaction year and quarter.

    ``flat`` holds distinct (city, date, type, district) rows, so counting rows
    per group counts distinct events.
    """
    year = F.substring_index("date", "-", 1).try_cast("int")
    month = F.col("date").substr(F.instr("date", "-") + 1, F.lit(2))
    m = F.when(month.rlike(r"^[0-9]{2}\z"), month.cast("int"))
    quarter = F.when((m >= 1) & (m <= 12), ((m - 1) / 3).cast("int") + 1)
    return (
        flat.select("city", year.alias("year"), quarter.cast("int").alias("quarter"), "date", "type", "district")
        .groupBy("city", "year", "quarter")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def deal_volume_by_file(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows, distinct serials, summed prices and unreadable prices per period, city and file kind."""
    price = digits_int("total_price_ntd", "decimal(38,0)")
    keyed = with_file_city(rows, cities).select(
        period("file_path").alias("period"),
        "city",
        file_kind("file_path").alias("kind"),
        "serial_no",
        price.alias("_price"),
    )
    agg = keyed.groupBy("period", "city", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("serial_no").alias("n_serials"),
        F.coalesce(F.sum("_price"), F.lit(0)).cast("decimal(38,0)").alias("total_ntd"),
        F.count_if(F.col("_price").isNull()).alias("n_bad_price"),
    )
    return agg


def unit_price_by_district(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean and exact median unit price of residential deals per city and district."""
    priced = with_file_city(residential_priced(rows), cities)
    return priced.groupBy("city", "district").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.median("unit_price").cast("double").alias("median_unit_price"),
    )


def yoy_unit_price(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Median residential unit price per city and Gregorian transaction year, with year-on-year change."""
    priced = with_file_city(residential_priced(rows), cities).withColumn("year", gregorian_year("roc_date").try_cast("int"))
    yearly = (
        priced.where(F.col("year").isNotNull())
        .groupBy("city", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.median("unit_price").cast("double").alias("median_unit_price"))
    )
    prev = yearly.select(
        F.col("city").alias("_pcity"), (F.col("year") + 1).alias("_pyear"), F.col("median_unit_price").alias("_prev")
    )
    joined = yearly.join(
        prev, (F.col("city").eqNullSafe(F.col("_pcity"))) & (F.col("year") == F.col("_pyear")), "left"
    )
    return joined.select(
        "city",
        F.col("year").cast("int").alias("year"),
        "n",
        "median_unit_price",
        (F.col("median_unit_price") / F.col("_prev") - 1).alias("yoy"),
    )


def rolling_deal_counts(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct deals per city and registration quarter, with the trailing four-quarter total."""
    keyed = with_file_city(rows, cities).select(
        "city",
        period("file_path").alias("period"),
        period_index("file_path").alias("_q"),
        "serial_no",
    )
    per = keyed.groupBy("city", "period", "_q").agg(F.count_distinct("serial_no").alias("n_deals"))
    w = Window.partitionBy("city").orderBy("_q").rangeBetween(-3, 0)
    return per.select("city", "period", "n_deals", F.sum("n_deals").over(w).alias("n_last4"))


def lag_quarters(file_path: Column | str = "file_path", roc_date: Column | str = "roc_date") -> Column:
    """Quarters between the transaction date and the registering file's period (null when undecidable)."""
    ty = roc_year(roc_date).try_cast("int").cast("bigint")
    tm = roc_month(roc_date)
    tq = ty * 4 + ((tm - 1) / 3).cast("bigint") + 1
    fq = period_year(file_path).cast("bigint") * 4 + period_quarter(file_path)
    return (fq - tq).cast("int")


def registration_lag(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Distribution of registration lag in quarters per city, exact duplicate rows once."""
    once = with_file_city(distinct_rows(rows, "file_path", "roc_date"), cities)
    lagged = once.select("city", lag_quarters().alias("lag_quarters")).where(F.col("lag_quarters").isNotNull())
    return lagged.groupBy("city", "lag_quarters").agg(F.count(F.lit(1)).alias("n"))


def late_registrations(rows: DataFrame, min_lag: int = 2) -> DataFrame:
    """Deals registered ``min_lag`` or more quarters after their transaction."""
    keys = rows.select("file_path", "serial_no", "roc_date").distinct()
    lagged = keys.withColumn("lag_quarters", lag_quarters())
    return lagged.where(F.col("lag_quarters") >= min_lag)


def duplicate_deal_rows(rows: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal) with more than one copy.

    Only a digest of the columns that are not returned is shuffled, not the columns themselves.
    """
    shown = ["serial_no", "file_path", "total_price_ntd", "note"]
    others = F.unhex(row_digest([c for c in rows.columns if c not in shown])).alias("_others")
    groups = rows.select(*shown, others).groupBy(*shown, "_others").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(*shown, "copies")


def serial_revisions(rows: DataFrame) -> DataFrame:
    """Serial numbers registered in two or more distinct versions, with period and price span.

    The distinct spreads rows by all their columns, and the per-serial
    aggregate combines map-side, so a serial with very many versions is never
    gathered into one task.
    """
    versions = distinct_rows(rows, "serial_no", "file_path", "total_price_ntd")
    price = digits_int("total_price_ntd")
    pidx = period_index("file_path")
    per = versions.groupBy("serial_no").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_distinct("file_path").alias("n_files"),
        F.min_by(period("file_path"), pidx).alias("first_period"),
        F.max_by(period("file_path"), pidx).alias("last_period"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return per.where(F.col("n_versions") >= 2)


def presale_projects(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Per presale project: rows, distinct units, cancellations and price range."""
    presales = rows.where(F.col("project_name").isNotNull())
    once = distinct_rows(presales, "file_path", "project_name", "unit_no", "cancellation", "total_price_ntd")
    projects = with_file_city(once, cities)
    price = digits_int("total_price_ntd")
    return projects.groupBy("city", "project_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("unit_no").alias("n_units"),
        F.count("cancellation").alias("n_cancelled"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def presale_cancellations(rows: DataFrame) -> DataFrame:
    """Cancelled presale deals with the cancellation date in the Gregorian calendar."""
    pairs = (
        rows.where(F.col("cancellation").isNotNull())
        .groupBy("serial_no", "cancellation")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    token = F.split(F.col("cancellation"), " ").getItem(0)
    return pairs.select("serial_no", "cancellation", roc_to_iso(token).alias("cancel_iso"), "n_rows")


def parking_totals(parking: DataFrame, rows: DataFrame) -> DataFrame:
    """Parking spaces and summed parking price per deal found in both tables.

    Both sides are reduced to one row per serial number before the join.
    """
    spaces = parking.distinct().groupBy("serial_no").agg(
        F.count(F.lit(1)).alias("n_spaces"),
        F.coalesce(F.sum(digits_int("parking_price_ntd")), F.lit(0)).cast("bigint").alias("detail_price_sum"),
    )
    deals = rows.groupBy("serial_no").agg(F.count(F.lit(1)).alias("n_deal_rows"))
    return spaces.join(deals, "serial_no").select("serial_no", "n_spaces", "detail_price_sum", "n_deal_rows")


def parking_orphans(parking: DataFrame, rows: DataFrame) -> DataFrame:
    """Parking serial numbers that match no deal row, with their parking row counts."""
    per = parking.groupBy("serial_no").agg(F.count(F.lit(1)).alias("n_rows"))
    deals = rows.select("serial_no").distinct()
    return per.join(deals, "serial_no", "left_anti")


def building_age_at_sale(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Average and maximum building age at transaction per city and building type."""
    age = F.try_subtract(roc_year("roc_date"), roc_year("completed_roc")).try_cast("int")
    once = distinct_rows(rows, "file_path", "building_type", "roc_date", "completed_roc")
    aged = with_file_city(once, cities).withColumn("_age", age).where(F.col("_age") >= 0)
    return aged.groupBy("city", "building_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_age").alias("avg_age"),
        F.max("_age").cast("int").alias("max_age"),
    )


def floor_band(floors: Column) -> Column:
    """Largest band lower bound not above the floor count."""
    expr = F.lit(None).cast("int")
    for b in FLOOR_BANDS:
        expr = F.when(floors >= b, F.lit(b)).otherwise(expr)
    return expr


def floor_band_mix(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Row counts per city and building-height band, exact duplicates once."""
    floors = parse_floors("total_floors")
    banded = (
        distinct_rows(rows, "file_path", "total_floors")
        .select(city_code("file_path").alias("_code"), floor_band(floors).alias("band"))
        .where(F.col("band").isNotNull())
        .groupBy("_code", "band")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_city(banded, cities, F.col("_code")).groupBy("city", "band").agg(F.sum("n").alias("n"))


def tallest_floor_counts(rows: DataFrame, cities: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` largest distinct floor counts per city with their row counts."""
    counts = (
        rows.select(city_code("file_path").alias("_code"), parse_floors("total_floors").alias("floors"))
        .where(F.col("floors").isNotNull())
        .groupBy("_code", "floors")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    named = with_city(counts, cities, F.col("_code")).groupBy("city", "floors").agg(F.sum("n_rows").alias("n_rows"))
    ranked = named.withColumn(
        "rank", F.row_number().over(Window.partitionBy("city").orderBy(F.col("floors").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top)


def top_districts_towers(flat: DataFrame, top: int = 3) -> DataFrame:
    """Per city, districts with the most distinct tower events; ``top`` ranks with ties."""
    counts = flat.groupBy("city", "district").agg(F.count(F.lit(1)).alias("n_events"))
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("city").orderBy(F.col("n_events").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top)


def room_layout_mix(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Share of residential deals by room count per city, exact duplicates once."""
    kept = (
        distinct_rows(rows.where((F.col("main_use") == F.lit(RESIDENTIAL_USE)) & F.col("rooms").rlike(r"^[0-9]+\z")), "file_path", "rooms")
        .select(city_code("file_path").alias("_code"), F.col("rooms").try_cast("int").alias("rooms"))
        .groupBy("_code", "rooms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = with_city(kept, cities, F.col("_code")).groupBy("city", "rooms").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("city"))
    return named.select("city", "rooms", "n", (F.col("n") / total).alias("share"))


def price_outliers(rows: DataFrame, cities: DataFrame, k: float = 1.5) -> DataFrame:
    """Deals whose unit price lies beyond ``k`` interquartile ranges from their district's quartiles."""
    priced = rows.where(digits_int("unit_price_ntd_m2") > 0)
    once = distinct_rows(priced, "serial_no", "file_path", "district", "unit_price_ntd_m2")
    kept = with_file_city(once.withColumn("unit_price", digits_int("unit_price_ntd_m2")), cities).select("serial_no", "file_path", "city", "district", "unit_price")
    q = kept.groupBy("city", "district").agg(
        F.percentile(F.col("unit_price"), F.array(F.lit(0.25), F.lit(0.75))).alias("_q")
    )
    bounds = q.select(
        F.col("city").alias("_c"),
        F.col("district").alias("_d"),
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("q3"),
    )
    joined = kept.join(
        bounds,
        F.col("city").eqNullSafe(F.col("_c")) & F.col("district").eqNullSafe(F.col("_d")),
    )
    iqr = F.col("q3") - F.col("q1")
    out = (F.col("unit_price") < F.col("q1") - k * iqr) | (F.col("unit_price") > F.col("q3") + k * iqr)
    return joined.where(out).select("serial_no", "file_path", "city", "district", "unit_price", "q1", "q3")


def column_quality(rows: DataFrame) -> DataFrame:
    """Null and blank counts per source file and column, computed in one aggregation pass."""
    cols = [c for c in rows.columns if c != "file_path"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_if(is_blank(F.col(c))).alias(f"_b{i}"))
    per_file = rows.groupBy("file_path").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("n_null"), F.col(f"_b{i}").alias("n_blank"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("_s")
    return per_file.select("file_path", "n_rows", stacked).select(
        "file_path", "_s.column", "n_rows", "_s.n_null", "_s.n_blank"
    )


def trim_unicode(text: Column | str) -> Column:
    """Text without leading and trailing Unicode white space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def district_variants(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """District names per city that differ only by surrounding white space."""
    spellings = (
        rows.where(F.col("district").isNotNull())
        .groupBy(city_code("file_path").alias("_code"), "district")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    named = with_city(spellings, cities, F.col("_code")).withColumn("trimmed", trim_unicode("district"))
    per = named.groupBy("city", "trimmed").agg(
        F.count_distinct("district").alias("n_spellings"), F.sum("_n").alias("n_rows")
    )
    return per.where(F.col("n_spellings") > 1)


def deal_units_decode(rows: DataFrame) -> DataFrame:
    """Land, building and parking counts of each distinct transaction-pieces text."""
    counts = rows.groupBy("deal_units").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "deal_units",
        labelled_count("deal_units", "土地").alias("land"),
        labelled_count("deal_units", "建物").alias("buildings"),
        labelled_count("deal_units", "車位").alias("parking"),
        "n",
    )


def presale_premium(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Median residential unit price of presales against sales per city and transaction year.

    Rows as in :func:`residential_priced`; the year is the Gregorian transaction
    year; the file kind says sale (``A``) or presale (``B``). ``premium`` is the
    presale median over the sale median, minus 1 (null when either is missing).
    """
    priced = with_file_city(residential_priced(rows), cities).select(
        "city", gregorian_year("roc_date").try_cast("int").alias("year"), file_kind("file_path").alias("_kind"), "unit_price"
    )
    per = priced.where(F.col("year").isNotNull()).groupBy("city", "year").agg(
        F.count_if(F.col("_kind") == "A").alias("n_sale"),
        F.count_if(F.col("_kind") == "B").alias("n_presale"),
        F.median(F.when(F.col("_kind") == "A", F.col("unit_price"))).cast("double").alias("median_sale"),
        F.median(F.when(F.col("_kind") == "B", F.col("unit_price"))).cast("double").alias("median_presale"),
    )
    return per.withColumn("premium", F.col("median_presale") / F.col("median_sale") - 1)


def tower_share_by_city_year(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """Residential rows, tower rows and the tower share per city and registration year, repeats included.

    A health check for the tower job: how much of the residential volume its
    filter keeps, file year by file year.
    """
    from landreg.operators.tower import tower_filter

    flagged = with_file_city(rows, cities).select(
        "city",
        (period_year("file_path") + 1911).alias("year"),
        (F.col("main_use") == F.lit(RESIDENTIAL_USE)).alias("_res"),
        F.coalesce(tower_filter(), F.lit(False)).alias("_tower"),
    )
    per = flagged.groupBy("city", "year").agg(
        F.count_if("_res").alias("n_residential"), F.count_if("_tower").alias("n_tower")
    )
    return per.select(
        "city",
        F.col("year").cast("int").alias("year"),
        "n_residential",
        "n_tower",
        (F.col("n_tower") / F.col("n_residential")).alias("share"),
    )
