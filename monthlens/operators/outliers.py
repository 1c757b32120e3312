"""Exploratory outlier study: scores on the years shared by parts and total.

The exploration differs from the yearly metrics in three ways: a part-year's
volume is the mean of the raw non-null values of that year (a month with
repeated rows weighs more); only years where the total and at least one part
both have a volume are kept; and growth is rounded to 2 decimals before the
threshold flag and z-score are computed, z-scores being rounded too. Three
screens then keep the years in which any series stands out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthlens.functions.numeric import percent_change, percent_of, round_half_even
from monthlens.operators.editions import EDITION, explode_roster, lookup, panel, parts_sum, rosters
from monthlens.operators.yearly import DEFAULT_FACTOR, score_growth

LOOSE_Z = 1.5
STRICT_Z = 2.0


def kept_year_panel(raw_yearly_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Edition years where the total and some part both have a volume.

    Columns: ``area_id, release, year, vols, prev_vols`` (``prev_vols`` from the
    previous kept year), ``roster, parts, total_id``.
    """
    p = panel(raw_yearly_rows, "year", "volume").join(rosters(members), EDITION)
    kept = p.where(
        lookup("vols", "total_id").isNotNull()
        & F.exists("parts", lambda s: F.col("vols")[s].isNotNull())
    )
    w = Window.partitionBy(*EDITION).orderBy("year")
    return kept.withColumn("prev_vols", F.lag("vols").over(w))


def parts_and_total(raw_yearly_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Each edition part per kept year with its volume (null if none) and the total's."""
    p = kept_year_panel(raw_yearly_rows, members)
    rows = explode_roster(p).where(F.col("role") == "part")
    return rows.select(
        "area_id",
        "release",
        "series_id",
        "year",
        lookup("vols", "series_id").alias("part_volume"),
        lookup("vols", "total_id").alias("total_volume"),
    )


def exploration_shares(raw_yearly_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Parts per kept year: volumes, share of the total, combined share, growth; unrounded."""
    p = kept_year_panel(raw_yearly_rows, members)
    rows = explode_roster(p).where(F.col("role") == "part")
    total = lookup("vols", "total_id")
    return rows.select(
        "area_id",
        "release",
        "series_id",
        "year",
        lookup("vols", "series_id").alias("part_volume"),
        total.alias("total_volume"),
        percent_of(lookup("vols", "series_id"), total).alias("share_pct"),
        percent_of(parts_sum("vols"), total).alias("combined_pct"),
        percent_change(lookup("vols", "series_id"), lookup("prev_vols", "series_id")).alias("growth_pct"),
    )


def outlier_scores(raw_yearly_rows: DataFrame, members: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Per edition, member series and kept year: rounded growth, flag and rounded z-score."""
    p = kept_year_panel(raw_yearly_rows, members)
    rows = explode_roster(p)
    growth = round_half_even(
        percent_change(lookup("vols", "series_id"), lookup("prev_vols", "series_id")), 2
    )
    scored = score_growth(rows.withColumn("growth_pct", growth), "growth_pct", factor)
    return scored.select(
        "area_id",
        "release",
        "series_id",
        "year",
        "growth_pct",
        "threshold",
        round_half_even(F.col("zscore"), 2).alias("zscore"),
    )


def _screen(scores: DataFrame, condition) -> DataFrame:
    return scores.where(condition).select("area_id", "release", "year").distinct()


def loose_condition(z_limit: float = LOOSE_Z):
    return F.col("threshold") | F.coalesce(F.abs(F.col("zscore")) > F.lit(z_limit), F.lit(False))


def strict_condition(z_limit: float = STRICT_Z):
    return F.coalesce(F.abs(F.col("zscore")) > F.lit(z_limit), F.lit(False))


def screen_threshold(scores: DataFrame) -> DataFrame:
    """Edition years in which any series is flagged by the threshold rule."""
    return _screen(scores, F.col("threshold"))


def screen_loose(scores: DataFrame, z_limit: float = LOOSE_Z) -> DataFrame:
    """Edition years in which any series is flagged or has ``abs(z) > z_limit``."""
    return _screen(scores, loose_condition(z_limit))


def screen_strict(scores: DataFrame, z_limit: float = STRICT_Z) -> DataFrame:
    """Edition years in which any series has ``abs(z) > z_limit``; flags are ignored."""
    return _screen(scores, strict_condition(z_limit))


def swing_summary(scores: DataFrame) -> DataFrame:
    """Per edition and series: swing statistics and how many years each screen keeps."""
    a = F.abs(F.col("growth_pct"))
    return scores.groupBy("area_id", "release", "series_id").agg(
        F.avg(a).alias("mean_abs_growth"),
        F.stddev_samp(a).alias("stddev_abs_growth"),
        F.count_if(F.col("threshold")).cast("int").alias("flagged_years"),
        F.count_if(loose_condition()).cast("int").alias("loose_years"),
        F.count_if(strict_condition()).cast("int").alias("strict_years"),
    )
