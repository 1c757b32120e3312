"""Data-quality views over the raw feeds and saved responses.

They make visible what the analytics would otherwise hide: repeated rows,
conflicting values that averaging would blend, series the catalog does not
know, malformed texts per release and failed or truncated fetches. Each is
one aggregation that combines partially on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthlens.functions.text import (
    STRICT_MONTH_PATTERN,
    parse_period,
    parse_value,
    period_is_valid,
    value_is_blank,
    value_is_valid,
)
from monthlens.sources.tables import FEED_COLUMNS


def drop_repeated_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row, all columns compared exactly (nulls equal).

    Few rows repeat, so they are dealt out first and repeats dropped where they lie
    sorted. No task then has to hold the rows of a whole file, which may pack millions.
    """
    rows = raw.select(*FEED_COLUMNS).repartition("extract_id", "release", "series_id", "period")
    same = Window.partitionBy(*FEED_COLUMNS).orderBy("extract_id")
    return rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") == 1).drop("copy")


def conflicting_values(typed: DataFrame) -> DataFrame:
    """Release, series and month groups whose non-null values take two or more numbers.

    First collapses rows per distinct value (``-0.0`` and ``0.0`` are one
    number), then counts per group, so the shuffle carries at most one row per
    distinct value and task.
    """
    per_value = typed.groupBy("release", "series_id", "period", "value").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy("release", "series_id", "period")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
        .select(
            "release",
            "series_id",
            "period",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_values",
            "min_value",
            "max_value",
        )
    )


def uncatalogued_series(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series of the feed with no exact match in the catalog, with row counts and release span.

    Rows are counted per series and release first, so that the first and last
    release are found among those few rows and the anti-join sees one per series.
    """
    per_series = raw.groupBy("series_id", "release").agg(F.count(F.lit(1)).alias("n")).groupBy("series_id").agg(
        F.sum("n").alias("row_count"),
        F.min("release").alias("first_release"),
        F.max("release").alias("last_release"),
    )
    return per_series.join(catalog.select("series_id"), "series_id", "left_anti")


def malformed_counts(raw: DataFrame) -> DataFrame:
    """Per release: rows, malformed periods, malformed values, missing values."""
    return raw.groupBy("release").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~period_is_valid("period")).alias("bad_period"),
        F.count_if(~value_is_valid("value")).alias("bad_value"),
        F.count_if(value_is_blank("value")).alias("missing_value"),
    )


def select_series(raw: DataFrame, catalog: DataFrame, frequency: str = "monthly") -> DataFrame:
    """Raw rows of catalogued series at a frequency whose period is exactly ``YYYY-MM``.

    One scan of the feed and a plain semi-join: adaptive execution broadcasts a
    small catalog by its size in bytes, and splits the partitions of the totals
    and drivers, which every extract repeats, where it has to shuffle.
    """
    listed = catalog.where(F.col("frequency") == frequency).select("series_id")
    rows = raw.where(F.col("period").rlike(STRICT_MONTH_PATTERN))
    return rows.join(listed, "series_id", "left_semi").select(*FEED_COLUMNS)


def period_texts(*raws: DataFrame) -> DataFrame:
    """Every distinct period text with its month date and whether it is well formed."""
    texts = None
    for raw in raws:
        t = raw.select(F.col("period").alias("period_text"))
        texts = t if texts is None else texts.unionByName(t)
    return texts.where(F.col("period_text").isNotNull()).distinct().select(
        "period_text",
        parse_period("period_text").alias("period"),
        period_is_valid("period_text").alias("well_formed"),
    )


def value_texts(*raws: DataFrame) -> DataFrame:
    """Every distinct non-null value text with its number and whether it is well formed."""
    texts = None
    for raw in raws:
        t = raw.select(F.col("value").alias("value_text"))
        texts = t if texts is None else texts.unionByName(t)
    return texts.where(F.col("value_text").isNotNull()).distinct().select(
        "value_text",
        parse_value("value_text").alias("value"),
        value_is_valid("value_text").alias("well_formed"),
    )


def fetch_counts(responses: DataFrame) -> DataFrame:
    """Fetches per release and HTTP status, and how many distinct bodies they hold.

    Bodies are compared through their SHA-256 digest and length, so the
    distinct count shuffles 40 bytes per fetch instead of the body (up to
    about a megabyte).
    """
    digest = F.concat(F.sha2(F.col("body"), 256), F.lit(":"), F.length("body").cast("string"))
    return responses.groupBy("release", "http_status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct(digest).alias("distinct_bodies"),
    )


def latest_n(monthly_rows: DataFrame, n: int = 5000) -> DataFrame:
    """Per edition, the newest ``n`` monthly values across its series (period desc, series asc)."""
    w = Window.partitionBy("area_id", "release").orderBy(F.col("period").desc(), F.col("series_id").asc())
    ranked = monthly_rows.select(
        "area_id", "release", "series_id", "period", "value", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= n).select(
        "area_id", "release", "series_id", "period", "value", F.col("rank").cast("int").alias("rank")
    )


def series_gaps(typed: DataFrame) -> DataFrame:
    """Runs of missing months between two months with a value, per release and series."""
    months = typed.where(F.col("value").isNotNull()).select("release", "series_id", "period").distinct()
    before = F.lag("period").over(Window.partitionBy("release", "series_id").orderBy("period"))
    missing = F.months_between("period", "before").cast("int") - 1
    return months.withColumn("before", before).withColumn("months", missing).where(F.col("months") > 0).select(
        "release",
        "series_id",
        F.add_months("before", 1).alias("gap_start"),
        F.add_months("period", -1).alias("gap_end"),
        "months",
    )


def extract_summary(raw: DataFrame) -> DataFrame:
    """Rows per extract, series and unit, with the first month among the well-formed ones."""
    sound = period_is_valid("period") & value_is_valid("value")
    return raw.groupBy("extract_id", "series_id", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(sound, parse_period("period"))).alias("first_period")
    )


def catalog_proposals(extracts: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """A catalog entry for each uncatalogued series of an :func:`extract_summary`.

    An extract delivers one area's series, so the catalogued parts that came
    with a series name its area. The unit is the one on most rows.
    """
    new = extracts.join(catalog.select("series_id"), "series_id", "left_anti")
    units = new.groupBy("series_id", "unit").agg(F.sum("n").alias("n"), F.min("first_period").alias("first_period"))
    commonest = F.min(F.when(F.col("unit").isNotNull(), F.struct((-F.col("n")).alias("n"), "unit")))
    facts = units.groupBy("series_id").agg(
        commonest["unit"].alias("unit"), F.date_format(F.min("first_period"), "yyyy-MM").alias("first_period")
    )
    parts = catalog.where((F.col("role") == "part") & F.col("area_id").isNotNull()).select("series_id", "area_id")
    delivered = extracts.join(parts, "series_id").select("extract_id", "area_id").distinct()
    near = new.select("series_id", "extract_id").distinct().join(delivered, "extract_id").select("series_id", "area_id").distinct()
    candidates = near.groupBy("series_id").agg(F.count(F.lit(1)).alias("found"), F.min("area_id").alias("one"))
    joined = facts.join(candidates, "series_id", "left").select(
        "*", F.coalesce("found", F.lit(0)).cast("long").alias("area_count"), F.when(F.col("found") == 1, F.col("one")).alias("area_id")
    )
    return joined.join(areas.select("area_id", "total_series_id"), "area_id", "left").select(
        "series_id", "area_count", "area_id", "total_series_id", "unit", "first_period"
    )


def reconcile(latest: DataFrame, typed: DataFrame, requested: DataFrame) -> DataFrame:
    """Months on which the latest fetch and the landed feed disagree, among requested series.

    ``latest`` has one record per release, series and month; ``requested`` the
    releases and series asked for. Two sides without a number agree.
    """
    keys = ["release", "series_id", "period"]
    asked = requested.distinct()
    typed, latest = (side.join(asked, ["release", "series_id"], "left_semi") for side in (typed, latest))
    feed = typed.where(F.col("value").isNotNull()).groupBy(*keys).agg(F.min("value").alias("feed_min"), F.max("value").alias("feed_max"))
    fetched = latest.where(F.col("value").isNotNull()).select(*keys, F.col("value").alias("response_value"))
    both = fetched.join(feed, keys, "full")
    same = (F.col("response_value") == F.col("feed_min")) & (F.col("feed_min") == F.col("feed_max"))
    issue = (
        F.when(F.col("feed_min").isNull(), "missing_in_feed")
        .when(F.col("response_value").isNull(), "missing_in_response")
        .when(~same, "different")
    )
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(*keys, "issue", "response_value", "feed_min", "feed_max")
