"""Typing, validation and quarantine of the raw long feeds.

A raw feed row carries its period and value as text. ``typed_rows`` keeps the
well-formed rows with ``period`` as the first day of its month and ``value``
as a double (null for null or blank text); ``quarantined_rows`` keeps the
others unchanged with the field that failed. Both are single projections and
filters over the scan, so they run fused with whatever consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthlens.functions.text import bad_field, parse_period, parse_value, period_is_valid, value_is_valid

TYPED_COLUMNS = [
    "extract_id",
    "release",
    "period",
    "series_id",
    "series_description",
    "value",
    "unit",
    "loaded_at",
]


def typed_rows(raw: DataFrame) -> DataFrame:
    """Well-formed raw rows, typed; repeated rows are kept and nothing else changes.

    The projection runs after the validity filter, so it parses without
    re-checking: the month comes from the fixed ``YYYY-MM`` positions.
    """
    period = F.trim("period")
    value = F.trim("value")
    return raw.where(period_is_valid("period") & value_is_valid("value")).select(
        "extract_id",
        "release",
        F.make_date(
            F.substring(period, 1, 4).try_cast("int"), F.substring(period, 6, 2).try_cast("int"), F.lit(1)
        ).alias("period"),
        "series_id",
        "series_description",
        F.when(value != F.lit(""), value.try_cast("double")).alias("value"),
        "unit",
        "loaded_at",
    )


def monthly_stats(typed: DataFrame) -> DataFrame:
    """One pass over typed rows: per release, series and month, the sum and count of
    non-null values and the number of rows.

    Monthly means, monthly sums and raw-row yearly means all derive from this
    table, so the raw feed is aggregated once. Rows are dealt by release and
    series, so that the months of a series lie together and later steps per
    year or series combine them before they shuffle.
    """
    return typed.select("release", "series_id", "period", "value").repartition("release", "series_id").groupBy("release", "series_id", "period").agg(
        F.sum("value").alias("value_sum"),
        F.count("value").alias("value_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


def months_by_year(typed: DataFrame) -> DataFrame:
    """One pass over typed rows: per release, series and year, its months and its yearly means.

    ``months`` has a place for each month of the year, with what :func:`monthly_stats`
    has for it, or null where it has no rows. ``volume`` is
    the plain mean of the monthly means and ``raw_volume`` the mean of the raw values,
    null without any. The rows of a year mostly lie together, so each task combines
    them before they are shuffled.
    """
    month = F.month("period")
    sums = []
    for m in range(1, 13):
        value = F.when(month == m, F.col("value"))
        sums += [F.sum(value).alias(f"sum{m}"), F.count(value).alias(f"count{m}"), F.count(F.when(month == m, 1)).alias(f"rows{m}")]
    years = typed.groupBy("release", "series_id", F.year("period").alias("year")).agg(*sums)
    months = F.array(*(
        F.when(F.col(f"rows{m}") > 0, F.struct(
            F.make_date("year", F.lit(m), F.lit(1)).alias("period"), F.col(f"sum{m}").alias("value_sum"),
            F.col(f"count{m}").alias("value_count"), F.col(f"rows{m}").alias("row_count"),
        )) for m in range(1, 13)
    ))
    means = F.sort_array(F.array(*(F.try_divide(f"sum{m}", f"count{m}") for m in range(1, 13))))
    # Added up over arrays: written out month by month, the method that Spark generates is too long to be compiled.
    every = lambda name: F.array(*(F.col(f"{name}{m}") for m in range(1, 13)))
    known = F.size(F.array_compact(means))
    total = F.aggregate(every("sum"), F.lit(0.0), lambda added, x: added + F.coalesce(x, F.lit(0.0)))
    count = F.aggregate(every("count"), F.lit(0).cast("long"), lambda added, x: added + x)
    years = years.select(
        "release", "series_id", "year", months.alias("months"), means.alias("means"), known.alias("known"),
        F.try_divide(total, count).alias("raw_volume"),
    )
    # added in ascending order, as in ordered_mean
    ascending = sum((F.coalesce(F.get("means", F.lit(m)), F.lit(0.0)) for m in range(12)), F.lit(0.0))
    return years.select("release", "series_id", "year", "months", F.try_divide(ascending, "known").alias("volume"), "raw_volume")


def means_from_stats(stats: DataFrame) -> DataFrame:
    """Monthly means (non-null only) from :func:`monthly_stats`; equal to ``avg``."""
    return stats.where(F.col("value_count") > 0).select(
        "release", "series_id", "period", F.try_divide(F.col("value_sum"), F.col("value_count")).alias("value")
    )


def each_month(years: DataFrame, value) -> DataFrame:
    """``release, series_id, year, values``: what ``value`` makes of each of the twelve ``months``, null for a missing one."""
    return years.select("release", "series_id", "year", F.array(*(value(F.get("months", F.lit(m))) for m in range(12))).alias("values"))


def month_mean(month: "F.Column") -> "F.Column":
    return F.try_divide(month["value_sum"], month["value_count"])


def month_sum(month: "F.Column") -> "F.Column":
    """The sum of a month's values; 0 if its rows are all null."""
    return F.when(month.isNotNull(), F.coalesce(month["value_sum"], F.lit(0.0)))


def months_together(monthly: DataFrame) -> DataFrame:
    """Monthly values as ``release, series_id, year, values``, with a place for each month of the year."""
    value = lambda m: F.max(F.when(F.month("period") == m, F.col("value")))
    return monthly.groupBy("release", "series_id", F.year("period").alias("year")).agg(F.array(*map(value, range(1, 13))).alias("values"))


def sums_from_stats(stats: DataFrame) -> DataFrame:
    """Monthly sums from :func:`monthly_stats`; months whose rows are all null sum to 0."""
    return stats.select(
        "release", "series_id", "period", F.coalesce(F.col("value_sum"), F.lit(0.0)).alias("value")
    )


def _malformed(raw: DataFrame) -> DataFrame:
    bad = raw.where(~(period_is_valid("period") & value_is_valid("value")))
    return bad.withColumn("bad_field", bad_field("period", "value"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Malformed raw rows exactly as stored, with ``bad_field`` period, value or both."""
    return _malformed(raw).select("extract_id", "release", "period", "series_id", "value", "loaded_at", "bad_field")


def quarantined_full_rows(raw: DataFrame) -> DataFrame:
    """Malformed raw rows with every raw column, for writing a quarantine table."""
    return _malformed(raw)


def monthly_means(typed: DataFrame) -> DataFrame:
    """Monthly value per release, series and period: the mean of the non-null values.

    Repeated and re-sent rows all count. Groups whose values are all null give
    no row. The aggregation is partial on the map side, so a series repeated in
    many extracts (a shared national total) shuffles one partial per task.
    """
    return (
        typed.groupBy("release", "series_id", "period")
        .agg(F.avg("value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def ordered_mean(values: "F.Column") -> "F.Column":
    """Mean of an array of doubles, summed in ascending order.

    The sum of doubles depends on the order of addition, and an exact decimal
    tie (such as a mean of 65.525 from two-decimal months) then rounds either
    way. Adding in ascending order makes the result independent of how rows
    were partitioned.
    """
    total = F.aggregate(F.sort_array(values), F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(total, F.size(values).cast("double"))


def yearly_means(monthly: DataFrame) -> DataFrame:
    """Plain yearly mean of the monthly values per release, series and year.

    Months without a value are skipped and partial years count. A group holds
    at most twelve values, so it is summed in a fixed order (see
    :func:`ordered_mean`).
    """
    return (
        monthly.where(F.col("value").isNotNull())
        .groupBy("release", "series_id", F.year("period").alias("year"))
        .agg(ordered_mean(F.collect_list("value")).alias("volume"))
    )
