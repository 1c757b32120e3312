"""Yearly metrics per edition: means, shares of the total, growth and outlier scores.

The edition-year grid has one row per edition, member series and edition
year (a year in which any member has a yearly mean); a member without a
mean that year still gets its row, with null volume. Growth compares an
edition year with the edition's previous year, so a year the series lacks
gives null growth there and in the year after: gaps are never bridged.

Outlier scores use the absolute growth of each series over all its edition
years, forecasts and the scored year included: the threshold flag is
``abs(g) > factor * mean(abs(g))`` (false when growth is null) and the
z-score is ``(abs(g) - mean) / stddev_samp``. A negative z-score means a
calm year, not a decline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthlens.functions.numeric import percent_change, percent_of, round_half_even, safe_ratio
from monthlens.operators.editions import EDITION, explode_roster, lookup, panel, parts_sum, rosters
from monthlens.operators.frames import float_columns

METRICS = ("pct_share", "growth_rate", "mean_threshold", "zscore")
DEFAULT_FACTOR = 1.5


def edition_year_panel(yearly_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Edition years with this and the previous edition year's member values.

    Columns: ``area_id, release, year, vols, prev_vols, roster, parts, total_id``.
    """
    p = panel(yearly_rows, "year", "volume")
    w = Window.partitionBy(*EDITION).orderBy("year")
    p = p.withColumn("prev_vols", F.lag("vols").over(w))
    return p.join(rosters(members), EDITION)


def score_growth(grid: DataFrame, growth: str = "growth_pct", factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Add ``abs_growth``, ``threshold`` and ``zscore`` from whole-history statistics per series."""
    series = Window.partitionBy(*EDITION, "series_id")
    abs_g = F.abs(F.col(growth))
    mean = F.avg("abs_growth").over(series)
    std = F.stddev_samp("abs_growth").over(series)
    return (
        grid.withColumn("abs_growth", abs_g)
        .withColumn("threshold", F.coalesce(F.col("abs_growth") > mean * F.lit(factor), F.lit(False)))
        .withColumn("zscore", safe_ratio(F.col("abs_growth") - mean, std))
    )


def edition_year_grid(
    yearly_rows: DataFrame,
    members: DataFrame,
    metrics: tuple[str, ...] | list[str] = METRICS,
    factor: float = DEFAULT_FACTOR,
) -> DataFrame:
    """The unrounded yearly metrics, one row per edition, member series and edition year.

    ``yearly_rows``: ``area_id, release, series_id, year, volume`` (from
    :func:`~monthlens.operators.editions.attach`). ``metrics`` picks the
    families to add, out of ``pct_share``, ``growth_rate``, ``mean_threshold``
    and ``zscore``; growth is computed whenever a score needs it. Unknown
    names raise ``ValueError``.
    """
    unknown = [m for m in metrics if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}; choose from {list(METRICS)}")
    p = edition_year_panel(yearly_rows, members)
    grid = explode_roster(p.withColumn("combined_pct", percent_of(parts_sum("vols"), lookup("vols", "total_id"))))
    grid = grid.withColumn("volume", lookup("vols", "series_id"))
    out = ["area_id", "release", "series_id", "role", "alias", "year", "volume"]
    if "pct_share" in metrics:
        grid = grid.withColumn(
            "share_pct",
            F.when(F.col("role") == "part", percent_of(F.col("volume"), lookup("vols", "total_id"))),
        )
        out += ["share_pct", "combined_pct"]
    needs_growth = any(m in metrics for m in ("growth_rate", "mean_threshold", "zscore"))
    if needs_growth:
        grid = grid.withColumn("growth_pct", percent_change(F.col("volume"), lookup("prev_vols", "series_id")))
        if "growth_rate" in metrics:
            out.append("growth_pct")
    if "mean_threshold" in metrics or "zscore" in metrics:
        grid = score_growth(grid, "growth_pct", factor)
        if "mean_threshold" in metrics:
            out.append("threshold")
        if "zscore" in metrics:
            out.append("zscore")
    return grid.select(*out)


def round_doubles(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round every floating-point column half to even on its exact value; others pass through."""
    floats = set(float_columns(df))
    return df.select(
        *[round_half_even(F.col(c), decimals).alias(c) if c in floats else F.col(c) for c in df.columns]
    )


def yearly_metrics(yearly_rows: DataFrame, members: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """All four metric families per edition, series and year, rounded once to 2 decimals."""
    grid = edition_year_grid(yearly_rows, members, METRICS, factor)
    return round_doubles(grid, 2)


def combined_share(yearly_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Sum of the parts' yearly means as a percentage of the total, per edition year."""
    p = edition_year_panel(yearly_rows, members)
    return p.select(
        "area_id", "release", "year", percent_of(parts_sum("vols"), lookup("vols", "total_id")).alias("combined_pct")
    )


def growth_statistics(grid: DataFrame) -> DataFrame:
    """Mean and sample deviation of absolute growth per edition and series."""
    a = F.abs(F.col("growth_pct"))
    return grid.groupBy("area_id", "release", "series_id").agg(
        F.avg(a).alias("mean_abs_growth"), F.stddev_samp(a).alias("stddev_abs_growth")
    )


def series_scores(yearly: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Every series on its own per release: yearly mean, growth over its previous year, scores.

    Here each series stands alone, so growth compares a year with the series'
    own previous year that has a mean.
    """
    by_series = Window.partitionBy("release", "series_id")
    ordered = by_series.orderBy("year")
    g = yearly.withColumn("growth_pct", percent_change(F.col("volume"), F.lag("volume").over(ordered)))
    a = F.abs(F.col("growth_pct"))
    mean = F.avg(a).over(by_series)
    std = F.stddev_samp(a).over(by_series)
    return g.select(
        "release",
        "series_id",
        "year",
        "volume",
        "growth_pct",
        F.coalesce(a > mean * F.lit(factor), F.lit(False)).alias("threshold"),
        safe_ratio(a - mean, std).alias("zscore"),
    )
