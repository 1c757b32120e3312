"""Ready-made jobs over a data folder holding the raw tables.

Each function takes a ``SparkSession`` and the folder with
``observations``, ``price_records``, ``responses``, ``series_catalog`` and
``areas`` (Parquet) and returns its result as a DataFrame. Jobs that store
results write them under :func:`monthlens.session.job_dir` and return what
they wrote, read back.

Shared conventions: an **edition** is an area in one release; its series
are the catalogued parts of the area with a value in that release plus the
area's national total; the monthly value of a series is the mean of the
non-null values of the release's well-formed rows for that month.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthlens.functions.display import fixed_text, flag_text, percent_text
from monthlens.functions.numeric import round_half_even
from monthlens.operators import benchmarks, confidence, correlation as corr
from monthlens.operators import current as cur
from monthlens.operators import outliers as out
from monthlens.operators import quality as q
from monthlens.operators import layout, profiles, regimes, seasons, studies
from monthlens.operators import revisions as rev
from monthlens.operators import yearly as yr
from monthlens.operators.editions import EDITION, explode_roster, lookup, missing_parts, panel, rosters
from monthlens.operators.frames import insert_column_after
from monthlens.plans.pipeline import EditionPipeline
from monthlens.session import job_dir, materialize
from monthlens.sources import feeds, responses as resp, sinks, tables

log = logging.getLogger(__name__)

START_YEAR = 2020
ROW_CAP = 5000


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` in a new folder under ``path`` and read it back."""
    folder = sinks.new_folder(path)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


# ---------------------------------------------------------------- raw feed


def quarantine(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Store the malformed rows of a raw feed, as they came, with the field that failed."""
    return _written(spark, feeds.quarantined_full_rows(raw), path)


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the observation feed; store typed rows and, in a table of its own, the raw quarantine.

    A rerun over the same input stores the same tables anew.
    """
    base = job_dir(spark, data_dir, "load_observations")
    raw = tables.observations(spark, data_dir)
    quarantine(spark, raw, f"{base}/quarantine")
    return _written(spark, feeds.typed_rows(raw), f"{base}/typed")


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observation rows that fail validation, as stored, with the failing field."""
    return feeds.quarantined_rows(tables.observations(spark, data_dir))


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct period text of both feeds, parsed, with its validity."""
    return q.period_texts(tables.observations(spark, data_dir), tables.price_records(spark, data_dir))


def parse_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null value text of both feeds, parsed, with its validity."""
    return q.value_texts(tables.observations(spark, data_dir), tables.price_records(spark, data_dir))


def malformed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release: raw rows, malformed periods, malformed values and missing values."""
    return q.malformed_counts(tables.observations(spark, data_dir))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation feed with exact repeated rows removed."""
    return q.drop_repeated_rows(tables.observations(spark, data_dir))


def conflicting_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series months that one release reports with two or more different numbers."""
    return q.conflicting_values(feeds.typed_rows(tables.observations(spark, data_dir)))


def uncatalogued_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the observation feed missing from the series catalog."""
    return q.uncatalogued_series(tables.observations(spark, data_dir), tables.series_catalog(spark, data_dir))


def scan_series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of catalogued monthly series with a plain ``YYYY-MM`` period."""
    return q.select_series(tables.observations(spark, data_dir), tables.series_catalog(spark, data_dir))


def driver_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per release, driver series and month: mean of the non-null typed values."""
    return EditionPipeline(spark, data_dir).prices


def latest_n(spark: SparkSession, data_dir: str, rows: int = ROW_CAP) -> DataFrame:
    """Per edition, the newest 5,000 monthly values across its series, as the service's cap keeps."""
    p = EditionPipeline(spark, data_dir)
    return q.latest_n(p.monthly_rows, rows)


# ------------------------------------------------------------- responses


def scan_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per element of ``response.data`` of each successful saved response."""
    return resp.scan_records(tables.responses(spark, data_dir)).drop("fetched_at")


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the saved responses; malformed text fails the run."""
    records = resp.clean_records(resp.scan_records(tables.responses(spark, data_dir)))
    return records.drop("fetched_at")


def ingest_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fetch's record per release, series and month, from a stored table that grows by new records.

    Failed fetches are skipped and counted in a fetch report written next to
    the table; a rerun over the same responses adds nothing.
    """
    base = job_dir(spark, data_dir, "ingest_saved_responses")
    raw = tables.responses(spark, data_dir)
    report = _written(spark, q.fetch_counts(raw), f"{base}/fetch_report")
    failed = report.where(F.col("http_status") != resp.OK_STATUS).agg(F.sum("fetches")).first()[0] or 0
    log.info("skipped %d failed fetches", failed)
    latest = materialize(spark, resp.latest_fetch(resp.clean_records(resp.scan_records(raw))))
    keys = ["release", "series_id", "period", "response_id", "position"]
    return resp.latest_fetch(sinks.append_missing(latest, f"{base}/records", keys)).select(*resp.INGEST_COLUMNS)


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved fetches per release and HTTP status, with the number of distinct bodies."""
    return q.fetch_counts(tables.responses(spark, data_dir))


def truncated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses cut at the service's row cap, with how many records each lost."""
    return resp.truncated(tables.responses(spark, data_dir))


# ---------------------------------------------------------------- pivots


def _volumes(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("vols", "volumes")


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edition long to wide by month; duplicate observations are averaged."""
    p = EditionPipeline(spark, data_dir)
    return _volumes(p.months)


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edition long to wide by month with duplicates summed; all-null months give 0."""
    p = EditionPipeline(spark, data_dir)
    return _volumes(p.month_sums)


def pivot_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edition straight to years, averaging the raw non-null values of each year."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return _volumes(panel(p.raw_yearly_rows, "year", "volume")).withColumn("year", F.col("year").cast("int"))


def _alias_map(vols: str = "vols") -> F.Column:
    present = F.filter("roster", lambda m: F.col(vols)[m["series_id"]].isNotNull() & m["alias"].isNotNull())
    return F.map_from_entries(F.transform(present, lambda m: F.struct(m["alias"], F.col(vols)[m["series_id"]])))


def reshape_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide monthly table per edition keyed by short series names, with a year column."""
    p = EditionPipeline(spark, data_dir)
    months = p.months.join(rosters(p.members), EDITION)
    wide = months.select("area_id", "release", "period", _alias_map().alias("volumes"))
    return insert_column_after(wide, "period", "year", F.year("period"))


def yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean per edition and series: the plain mean of its monthly values."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return p.yearly_rows.select("area_id", "release", "series_id", F.col("year").cast("int"), "volume")


def chart_points(p: EditionPipeline) -> DataFrame:
    """Every edition series by month, in order of area, release, series and month.

    Rows are put in order while they hold whole years; their months follow in order.
    """
    some = lambda m: F.exists(F.map_values("vols"), lambda values: F.get(values, m).isNotNull())
    years = p.year_panel.withColumn("months", F.filter(F.sequence(F.lit(0), F.lit(11)), some)).join(rosters(p.members), EDITION)
    rows = explode_roster(years).select(*EDITION, "series_id", "alias", "year", "months", lookup("vols", "series_id").alias("values"))
    ordered = rows.orderBy(*EDITION, "series_id", "year").select("*", F.explode("months").alias("month"))
    return ordered.select(
        *EDITION, "series_id", "alias", F.make_date("year", F.col("month") + 1, F.lit(1)).alias("period"), F.get("values", F.col("month")).alias("value")
    )


def volume_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the volume chart: every edition series by month, gaps kept; written in order."""
    return _written(spark, chart_points(EditionPipeline(spark, data_dir)), job_dir(spark, data_dir, "volume_chart_feed"))


# ---------------------------------------------------------- yearly metrics


def _grid(p: EditionPipeline, metrics: Sequence[str] = yr.METRICS, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    return yr.edition_year_grid(p.yearly_rows, p.members, metrics, factor).withColumn("year", F.col("year").cast("int"))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each part's yearly mean as a percentage of its total, per edition year; unrounded."""
    g = _grid(EditionPipeline(spark, data_dir, yearly_only=True), ["pct_share"])
    return g.where(F.col("role") == "part").select("area_id", "release", "series_id", "year", "share_pct")


def combined_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts' summed yearly means as a percentage of the total, per edition year."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return yr.combined_share(p.yearly_rows, p.members).withColumn("year", F.col("year").cast("int"))


def growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year percent growth per edition, series and edition year; unrounded."""
    g = _grid(EditionPipeline(spark, data_dir, yearly_only=True), ["growth_rate"])
    return g.select("area_id", "release", "series_id", "year", "growth_pct")


def mean_abs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute growth per edition and series."""
    g = _grid(EditionPipeline(spark, data_dir, yearly_only=True), ["growth_rate"])
    return yr.growth_statistics(g).select("area_id", "release", "series_id", "mean_abs_growth")


def stddev_abs_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of absolute growth per edition and series."""
    g = _grid(EditionPipeline(spark, data_dir, yearly_only=True), ["growth_rate"])
    return yr.growth_statistics(g).select("area_id", "release", "series_id", "stddev_abs_growth")


def mean_threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether absolute growth exceeds 1.5 times the series' mean absolute growth."""
    g = _grid(EditionPipeline(spark, data_dir, yearly_only=True), ["mean_threshold"])
    return g.select("area_id", "release", "series_id", "year", "threshold")


def growth_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of absolute growth against the series' whole history; unrounded."""
    g = _grid(EditionPipeline(spark, data_dir, yearly_only=True), ["zscore"])
    return g.select("area_id", "release", "series_id", "year", "zscore")


YEARLY_COLUMNS = [
    "area_id",
    "release",
    "series_id",
    "year",
    "volume",
    "share_pct",
    "combined_pct",
    "growth_pct",
    "threshold",
    "zscore",
]


def _yearly_metrics(p: EditionPipeline, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    return yr.yearly_metrics(p.yearly_rows, p.members, factor).withColumn("year", F.col("year").cast("int"))


def yearly_metrics(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = yr.METRICS, factor: float = yr.DEFAULT_FACTOR
) -> DataFrame:
    """Yearly means, shares, growth, flags and z-scores per edition series, rounded to 2 places.

    ``metrics`` picks the families of columns; a year is flagged above ``factor`` times the mean swing.
    """
    grid = yr.round_doubles(_grid(EditionPipeline(spark, data_dir, yearly_only=True), metrics, factor))
    return grid.select(*[c for c in YEARLY_COLUMNS if c in grid.columns])


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("release", T.StringType()),
        T.StructField("row_id", T.IntegerType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("share_pct", T.DoubleType()),
        T.StructField("combined_pct", T.DoubleType()),
        T.StructField("growth_pct", T.DoubleType()),
        T.StructField("threshold", T.BooleanType()),
        T.StructField("zscore", T.DoubleType()),
    ]
)


def yearly_report_rows(p: EditionPipeline, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    """Yearly metrics with alias and a 0-based ``row_id`` per edition (by year, then series)."""
    m = _yearly_metrics(p, factor)
    w = Window.partitionBy(*EDITION).orderBy("year", "series_id")
    return m.select(
        "area_id",
        "release",
        (F.row_number().over(w) - 1).cast("int").alias("row_id"),
        "series_id",
        "alias",
        *[c for c in YEARLY_COLUMNS if c not in ("area_id", "release", "series_id")],
    )


def write_yearly_report(spark: SparkSession, p: EditionPipeline, path: str, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    folder = sinks.new_folder(path)
    sinks.write_csv(yearly_report_rows(p, factor), folder)
    return sinks.read_csv(spark, folder, REPORT_SCHEMA)


def yearly_share_report(spark: SparkSession, data_dir: str, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    """Quarantine the feed's malformed rows, then write the yearly report as CSV and read it back."""
    base = job_dir(spark, data_dir, "yearly_share_report")
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    quarantine(spark, p.raw, f"{base}/quarantine")
    return write_yearly_report(spark, p, f"{base}/report_csv", factor)


def series_growth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series of the feed scored on its own per release, catalogued or not; unrounded."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return yr.series_scores(p.yearly).select(
        "release", "series_id", F.col("year").cast("int"), "volume", "growth_pct", "threshold", "zscore"
    )


def format_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly metrics as display text: one-decimal percentages, two-decimal measures."""
    m = yearly_metrics(spark, data_dir)
    return m.select(
        "area_id",
        "release",
        "series_id",
        "year",
        fixed_text("volume", 2).alias("volume_text"),
        percent_text("share_pct", 1).alias("share_text"),
        percent_text("combined_pct", 1).alias("combined_text"),
        fixed_text("growth_pct", 2).alias("growth_text"),
        fixed_text("zscore", 2).alias("zscore_text"),
    )


def format_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly threshold flags as display text: True or blank."""
    m = yearly_metrics(spark, data_dir)
    return m.select("area_id", "release", "series_id", "year", flag_text("threshold").alias("threshold_text"))


# ------------------------------------------------------------ exploration


def join_parts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly raw-row part volumes joined to the total on the years both have."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return out.parts_and_total(p.raw_yearly_rows, p.members).withColumn("year", F.col("year").cast("int"))


def exploration_yearly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration's yearly table: raw-row volumes on shared years, shares and growth."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return out.exploration_shares(p.raw_yearly_rows, p.members).withColumn("year", F.col("year").cast("int"))


def _scores(p: EditionPipeline, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    return out.outlier_scores(p.raw_yearly_rows, p.members, factor).withColumn("year", F.col("year").cast("int"))


def outlier_report(spark: SparkSession, data_dir: str, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    """Exploratory scores on shared years: rounded growth, threshold flag, rounded z-score."""
    return _scores(EditionPipeline(spark, data_dir, yearly_only=True), factor)


def screen_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edition years with any series flagged by the 1.5 times mean rule."""
    return out.screen_threshold(_scores(EditionPipeline(spark, data_dir, yearly_only=True)))


def screen_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edition years with any flag or any absolute z-score above 1.5."""
    return out.screen_loose(_scores(EditionPipeline(spark, data_dir, yearly_only=True)))


def screen_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edition years with any absolute z-score above 2."""
    return out.screen_strict(_scores(EditionPipeline(spark, data_dir, yearly_only=True)))


def outlier_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swing statistics per edition series; the three screens are written as tables.

    The scores are written once and both the screens and the summary are
    computed from the stored scores, so the raw feed is read a single time.
    """
    base = job_dir(spark, data_dir, "outlier_exploration_report")
    scores = _written(spark, _scores(EditionPipeline(spark, data_dir, yearly_only=True)), f"{base}/scores")
    _written(spark, out.screen_threshold(scores), f"{base}/screen_threshold")
    _written(spark, out.screen_loose(scores), f"{base}/screen_loose")
    _written(spark, out.screen_strict(scores), f"{base}/screen_strict")
    return out.swing_summary(scores)


# ------------------------------------------------------------ correlation


def _lagged(p: EditionPipeline, lags: Sequence[int] = corr.DEFAULT_LAGS) -> DataFrame:
    return corr.add_lags(corr.join_driver(p.months, p.members, p.prices), lags)


def join_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edition months with the same release's driver price; unmatched months dropped."""
    p = EditionPipeline(spark, data_dir)
    joined = corr.join_driver(p.months, p.members, p.prices)
    return joined.select("area_id", "release", "period", F.col("vols").alias("volumes"), "price")


def driver_lags(spark: SparkSession, data_dir: str, lags: Sequence[int] = corr.DEFAULT_LAGS) -> DataFrame:
    """Joined edition months with the driver price ``lags`` joined months earlier."""
    return corr.lagged_detail(_lagged(EditionPipeline(spark, data_dir), lags))


def lagged_detail(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = corr.DEFAULT_LAGS, start_year: int = START_YEAR
) -> DataFrame:
    """The lagged monthly table from ``start_year`` on; lags are computed before the cut."""
    return corr.lagged_detail(_lagged(EditionPipeline(spark, data_dir), lags), start_year)


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each edition series with the same month's driver price; unrounded."""
    p = EditionPipeline(spark, data_dir)
    joined = corr.join_driver(p.months, p.members, p.prices)
    return corr.same_month_correlation(joined, p.members)


def lag_correlation_summary(spark: SparkSession, data_dir: str, lags: Sequence[int] = corr.DEFAULT_LAGS) -> DataFrame:
    """Correlation with the driver price in the same month and at ``lags``, rounded to 3 places."""
    p = EditionPipeline(spark, data_dir)
    s = corr.lag_summary(_lagged(p, lags), p.members, lags)
    return s.select("area_id", "release", "series_id", "lag", "lag_label", "corr")


CORRELATION_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("release", T.StringType()),
        T.StructField("row_id", T.IntegerType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("lag_label", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("corr", T.DoubleType()),
    ]
)


def write_correlation_report(
    spark: SparkSession, p: EditionPipeline, base: str, lags: Sequence[int] = corr.DEFAULT_LAGS, start_year: int = START_YEAR
) -> DataFrame:
    """Write the lag summary as CSV (``row_id`` per edition by lag, then series) and the
    lagged detail from the start year on as a table; return the summary read back.

    The lagged months feed both outputs, so with ``materialize`` they are
    written once and both branches scan the written table.
    """
    lagged = _lagged(p, lags)
    if p.materialize:
        lagged = materialize(spark, lagged)
    s = corr.lag_summary(lagged, p.members, lags)
    w = Window.partitionBy(*EDITION).orderBy("lag", "series_id")
    rows = s.select(
        "area_id",
        "release",
        (F.row_number().over(w) - 1).cast("int").alias("row_id"),
        "lag",
        "lag_label",
        "series_id",
        "alias",
        "corr",
    )
    folder = sinks.new_folder(f"{base}/summary_csv")
    sinks.write_csv(rows, folder)
    _written(spark, corr.lagged_detail(lagged, start_year), f"{base}/lagged_detail")
    return sinks.read_csv(spark, folder, CORRELATION_SCHEMA)


def price_correlation_report(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = corr.DEFAULT_LAGS, start_year: int = START_YEAR
) -> DataFrame:
    """Quarantine both feeds' malformed rows, then write the lag correlation report (CSV) and the lagged detail."""
    base = job_dir(spark, data_dir, "price_correlation_report")
    p = EditionPipeline(spark, data_dir)
    quarantine(spark, p.raw, f"{base}/quarantine")
    quarantine(spark, p.raw_prices, f"{base}/price_quarantine")
    return write_correlation_report(spark, p, base, lags, start_year)


def exploration_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed monthly volumes rounded to 2 places, correlated with the driver price at lags."""
    p = EditionPipeline(spark, data_dir)
    p.months = p.month_sums.withColumn("vols", F.transform_values("vols", lambda _, value: round_half_even(value, 2)))
    s = corr.lag_correlations(_lagged(p), p.members)
    return s.select("area_id", "release", "series_id", "lag", "corr")


# ----------------------------------------------------- current values


def _typed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = feeds.typed_rows(tables.observations(spark, data_dir))
    px = feeds.typed_rows(tables.price_records(spark, data_dir))
    return obs.unionByName(px)


def merge_release_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest release's value per series and month, from a stored table that grows by new releases.

    Malformed rows of both feeds are quarantined. A rerun adds nothing, and a
    late older release never wins.
    """
    base = job_dir(spark, data_dir, "merge_release_updates")
    quarantine(spark, tables.observations(spark, data_dir), f"{base}/quarantine")
    quarantine(spark, tables.price_records(spark, data_dir), f"{base}/price_quarantine")
    incoming = materialize(spark, cur.current_state(_typed_feeds(spark, data_dir)))
    keys = ["series_id", "period", "release", "loaded_at", "value_count"]
    return cur.finish(cur.newest(sinks.append_missing(incoming, f"{base}/releases", keys)))


CURRENT = "current"


def _current_pipeline(spark: SparkSession, data_dir: str) -> EditionPipeline:
    """Editions over the current values: one pseudo-release per area."""
    values = cur.current_values(_typed_feeds(spark, data_dir)).where(F.col("value").isNotNull())
    monthly = materialize(spark, values.select(F.lit(CURRENT).alias("release"), "series_id", "period", "value"))
    drivers = tables.areas(spark, data_dir).select(F.col("driver_series_id").alias("series_id")).distinct()
    prices = monthly.join(drivers, "series_id", "left_semi").select(*monthly.columns).withColumnRenamed("value", "price")
    return EditionPipeline(spark, data_dir, monthly=monthly, prices=prices)


def current_yearly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share, growth and outlier metrics per area on the current values, rounded."""
    m = _yearly_metrics(_current_pipeline(spark, data_dir))
    return m.select(*[c for c in YEARLY_COLUMNS if c != "release"])


def current_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged price correlation per area on the current values, rounded to 3 places."""
    p = _current_pipeline(spark, data_dir)
    s = corr.lag_summary(_lagged(p), p.members)
    return s.select("area_id", "series_id", "lag", "corr")


def price_correlation_confidence(spark: SparkSession, data_dir: str, lags: Sequence[int] = corr.DEFAULT_LAGS) -> DataFrame:
    """An interval around every price correlation of the current values, from resampled runs of months."""
    p = _current_pipeline(spark, data_dir)
    return confidence.correlation_intervals(_lagged(p, lags), p.members, lags).drop("release")


# --------------------------------------------------- histories of series


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that was ever current, with the span of time in which it was known.

    Rows with ``known_from`` at or before a moment and ``known_to`` after it, or
    null, are the values known at that moment.
    """
    return cur.known_values(_typed_feeds(spark, data_dir))


def _current_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = feeds.typed_rows(tables.observations(spark, data_dir))
    return cur.current_values(typed).where(F.col("value").isNotNull())


def production_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each series changed course, by a jump or a new trend, on its current values."""
    return regimes.regimes(_current_volumes(spark, data_dir))


def seasonally_adjusted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season and remainder of every series of both feeds, on its current values."""
    return seasons.seasonally_adjusted(cur.current_values(_typed_feeds(spark, data_dir)))


def forecast_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the published forecasts beside those of a plain trend forecast, per series and horizon."""
    p = EditionPipeline(spark, data_dir)
    return benchmarks.forecast_benchmark(p.monthly)


def production_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each series' yearly production rises or falls, however wild single years are."""
    values = _current_volumes(spark, data_dir).withColumn("release", F.lit(CURRENT))
    return studies.trend_test(feeds.yearly_means(values))


def feed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes, series, months and spread of values per unit, of all delivered up to each release.

    Summaries are stored; a run reads only the rows loaded after those it finds.
    """
    base = job_dir(spark, data_dir, "feed_profiles")
    stored = []
    for name, raw in (("observations", tables.observations(spark, data_dir)), ("prices", tables.price_records(spark, data_dir))):
        path, typed = f"{base}/{name}", feeds.typed_rows(raw)
        profiles.summaries(typed).limit(0).write.mode("ignore").parquet(path)  # makes the table if there is none
        until = spark.read.parquet(path).agg(F.max("loaded_until")).first()[0]
        fresh = typed if until is None else typed.where(F.col("loaded_at") > F.lit(until))
        # a row per unit and release, in one file: a run stopped half-way has stored all or nothing
        profiles.summaries(fresh).repartition(1).write.mode("append").parquet(path)
        stored.append(spark.read.parquet(path))
    return profiles.profiles(stored[0].unionByName(stored[1]))


# -------------------------------------------------------------- end to end


def end_to_end_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From saved responses to the yearly report, the correlation report and the chart points.

    The latest fetch's record per release, series and month stands in for the
    observation feed; driver prices come from the price feed.
    """
    base = job_dir(spark, data_dir, "end_to_end_report")
    raw = tables.responses(spark, data_dir)
    records = resp.clean_records(resp.scan_records(raw))
    ingested = _written(spark, resp.latest_fetch(records), f"{base}/ingested")
    monthly = ingested.where(F.col("value").isNotNull()).select("release", "series_id", "period", "value")
    p = EditionPipeline(spark, data_dir, monthly=monthly)
    p.year_panel = materialize(spark, p.year_panel)  # for the correlation and the chart
    report = write_yearly_report(spark, p, f"{base}/yearly_csv")
    write_correlation_report(spark, p, f"{base}/correlation")
    _written(spark, chart_points(p), f"{base}/chart_points")
    return report


# ------------------------------------------------------------- revisions


def _monthly_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per release, series and month over both feeds, materialised once."""
    stats = feeds.monthly_stats(_typed_feeds(spark, data_dir).select("release", "series_id", "period", "value"))
    return feeds.means_from_stats(materialize(spark, stats))


def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each release revised every series month against the previous release carrying it."""
    return rev.revisions(_monthly_all_feeds(spark, data_dir))


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast month against the first release in which that month is history, by horizon."""
    return rev.forecast_errors(_monthly_all_feeds(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and horizon: how many forecasts were scored and their mean absolute errors."""
    return rev.forecast_accuracy(rev.forecast_errors(_monthly_all_feeds(spark, data_dir)))


def edition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued parts missing from each edition, with the last release that still carried them."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    present = p.yearly.select("release", "series_id").distinct()
    return missing_parts(present, p.members, p.catalog, p.areas)


# --------------------------------------------------------------- studies


def area_report_files(spark: SparkSession, data_dir: str, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    """Each edition's yearly report as a CSV file of its own, a column per series and measure, read back."""
    base = job_dir(spark, data_dir, "area_report_files")
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    quarantine(spark, p.raw, f"{base}/quarantine")
    folder = sinks.new_folder(f"{base}/files")
    layout.write_report_files(layout.report_files(_grid(p, factor=factor), p.members), folder)
    return layout.read_report_files(spark, folder)


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final share, sharpest year, undisputed outlier years and strongest price lag of every edition series."""
    base = job_dir(spark, data_dir, "findings_report")
    p = EditionPipeline(spark, data_dir)
    quarantine(spark, p.raw, f"{base}/quarantine")
    quarantine(spark, p.raw_prices, f"{base}/price_quarantine")
    return _written(spark, studies.findings(_yearly_metrics(p), corr.lag_summary(_lagged(p), p.members)), f"{base}/findings")


def overturned_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of an area's report that its next edition overturned."""
    p = EditionPipeline(spark, data_dir)
    found = studies.findings(_yearly_metrics(p), corr.lag_summary(_lagged(p), p.members))
    return studies.overturned_findings(materialize(spark, found))


def leading_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part led each edition's production, from which year to which."""
    led = studies.leading_parts(_grid(EditionPipeline(spark, data_dir, yearly_only=True), ["pct_share"]))
    return led.select("area_id", "release", "from_year", "to_year", "series_id", "share_pct")


def reconcile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months on which the landed feed and the saved responses disagree, for every series asked for."""
    raw = tables.responses(spark, data_dir)
    # stored first, so that the joins neither reach down to the bodies nor wait for them
    latest = materialize(spark, resp.latest_fetch(resp.clean_records(resp.scan_records(raw))).select("release", "series_id", "period", "value"))
    asked = raw.where(F.col("http_status") == resp.OK_STATUS).select("release", F.explode("requested_series").alias("series_id"))
    asked = materialize(spark, asked.distinct())
    return q.reconcile(latest, feeds.typed_rows(tables.observations(spark, data_dir)), asked)


def catalog_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed catalog entry for every series that the catalog lacks."""
    extracts = materialize(spark, q.extract_summary(tables.observations(spark, data_dir)))
    return q.catalog_proposals(extracts, tables.series_catalog(spark, data_dir), tables.areas(spark, data_dir))


def growth_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many percentage points each part added to its total's growth, per edition year."""
    p = EditionPipeline(spark, data_dir, yearly_only=True)
    return studies.growth_contributions(p.yearly_rows, p.members).withColumn("year", F.col("year").cast("int"))


def local_outliers(spark: SparkSession, data_dir: str, reach: int = 2, factor: float = yr.DEFAULT_FACTOR) -> DataFrame:
    """Years whose growth stands out against the ``reach`` years on either side."""
    return studies.local_outliers(_grid(EditionPipeline(spark, data_dir, yearly_only=True), ["growth_rate"]), reach, factor)


def swings_by_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical yearly swing of current values by years since a series began, per commodity."""
    p = _current_pipeline(spark, data_dir)
    return studies.swings_by_maturity(_grid(p, ["growth_rate"]), p.areas)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing months inside each series of both feeds, per release."""
    return q.series_gaps(_typed_feeds(spark, data_dir))
