"""Editions and their series.

An **edition** is an area in one release: the release republishes the area's
part series and the national total they are compared with. The edition
exists when some catalogued part of the area has a value in the release.
Its **members** are those parts plus the area's total series.

Values are computed once per release and series (a national total is shared
by many areas) and only then attached to editions:

* part values join on ``series_id``; a part belongs to exactly one area, so
  this join has no hot key;
* total values are first cut down to the few total series (bounded by
  totals x releases x calendar steps) and joined on ``(release, series_id)``
  in a plain join, which adaptive execution turns into a broadcast by its size
  in bytes, or splits where a total's key is skewed.

Everything after attachment is keyed by ``(area_id, release)``. Panels are
repartitioned on that key once, and every later aggregate, window and
co-partitioned join reuses the partitioning without another shuffle. One
edition holds at most a few hundred series (part aliases are two letters,
unique within an area) times the calendar, so no partition can be skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


EDITION = ["area_id", "release"]


def area_parts(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Catalogued part series of known areas: ``series_id, area_id, alias, driver_series_id``."""
    parts = catalog.where((F.col("role") == "part") & F.col("area_id").isNotNull()).select(
        "series_id", "area_id", "alias"
    )
    return parts.join(areas.select("area_id", "driver_series_id"), "area_id").select(
        "series_id", "area_id", "alias", "driver_series_id"
    )


def edition_members(present: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Members of every edition.

    ``present`` holds ``(release, series_id)`` for each series with a value in a
    release. Returns ``area_id, release, series_id, alias, role,
    driver_series_id`` with one row per part that has a value in the release
    and one row for the area's total (alias from the total's own catalog row),
    role ``part`` or ``total``; the area's driver rides along on every row.
    """
    parts = area_parts(catalog, areas)
    part_members = present.select("release", "series_id").join(parts, "series_id").select(
        "area_id", "release", "series_id", "alias", F.lit("part").alias("role"), "driver_series_id"
    )
    editions = part_members.select(*EDITION, "driver_series_id").distinct()
    total_alias = catalog.select(
        F.col("series_id").alias("total_series_id"), F.col("alias").alias("total_alias")
    )
    totals = (
        editions.join(areas.select("area_id", "total_series_id"), "area_id")
        .join(total_alias, "total_series_id", "left")
        .select(
            "area_id",
            "release",
            F.col("total_series_id").alias("series_id"),
            F.col("total_alias").alias("alias"),
            F.lit("total").alias("role"),
            "driver_series_id",
        )
    )
    return part_members.unionByName(totals)


def attach(values: DataFrame, members: DataFrame) -> DataFrame:
    """Attach per-release series values to the editions whose member they are.

    ``values`` is keyed by ``release, series_id`` plus a time column; the result
    adds ``area_id`` (and keeps every value column).
    """
    keys = ["release", "series_id"]
    parts = members.where(F.col("role") == "part").select("area_id", *keys)
    totals = members.where(F.col("role") == "total").select("area_id", *keys)
    total_ids = totals.select("series_id").distinct()
    total_values = values.join(total_ids, "series_id", "left_semi")
    part_rows = values.join(parts, keys)
    total_rows = totals.join(total_values, keys)
    cols = ["area_id"] + [c for c in values.columns]
    return part_rows.select(*cols).unionByName(total_rows.select(*cols))


def rosters(members: DataFrame) -> DataFrame:
    """One row per edition: member list, part list, total series and driver series.

    Lists are sorted by series, so sums over parts run in a fixed order.
    """
    return members.groupBy(*EDITION).agg(
        F.array_sort(F.collect_list(F.struct("series_id", "role", "alias"))).alias("roster"),
        F.array_sort(
            F.collect_list(F.when(F.col("role") == "part", F.col("series_id")))
        ).alias("parts"),
        F.max(F.when(F.col("role") == "total", F.col("series_id"))).alias("total_id"),
        F.max("driver_series_id").alias("driver_series_id"),
    )


def panel(rows: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """One row per edition and time step with ``vols``: member series to value.

    Only steps where some member has a value appear. The input is
    repartitioned by edition here, and everything downstream of the panel
    relies on that partitioning.
    """
    return (
        rows.where(F.col(value_col).isNotNull())
        .repartition(*EDITION)
        .groupBy(*EDITION, time_col)
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct(F.col("series_id"), F.col(value_col))))
            ).alias("vols")
        )
    )


def months_of_years(years: DataFrame) -> DataFrame:
    """A panel by month, ``vols`` with the series that have a value, from one by year with twelve ``values`` per series.

    Rows are dealt out by edition while they hold whole years, a twelfth as many as there are months.
    """
    def month(m):
        known = F.filter(F.map_entries("vols"), lambda s: F.get(s["value"], m).isNotNull())
        vols = F.map_from_entries(F.transform(known, lambda s: F.struct(s["key"], F.get(s["value"], m))))
        return F.struct(F.make_date("year", m + 1, F.lit(1)).alias("period"), vols.alias("vols"))

    return years.select(*EDITION, F.inline(F.transform(F.sequence(F.lit(0), F.lit(11)), month))).where(F.size("vols") > 0)


def lookup(map_col: str, key) -> F.Column:
    """Value of ``key`` in a map column, null when absent."""
    key = F.col(key) if isinstance(key, str) else key
    return F.col(map_col)[key]


def parts_sum(map_col: str) -> F.Column:
    """Sum of the parts' values in ``map_col``; null when any part lacks one."""
    return F.aggregate(
        F.col("parts"), F.lit(0.0), lambda acc, s: acc + F.col(map_col)[s]
    )


def explode_roster(df: DataFrame) -> DataFrame:
    """One row per member for each row of an edition-level frame that carries ``roster``."""
    return df.select("*", F.explode("roster").alias("m")).select(
        *[c for c in df.columns if c != "roster"],
        F.col("m.series_id").alias("series_id"),
        F.col("m.role").alias("role"),
        F.col("m.alias").alias("alias"),
    )


def missing_parts(present: DataFrame, members: DataFrame, catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Catalogued parts of each edition's area that carry no value in its release.

    ``last_release`` is the newest earlier release in which the part had a
    value (null if none). It is found with a window per series over the
    releases, which holds one row per release.
    """
    editions = members.select(*EDITION).distinct()
    candidates = editions.join(area_parts(catalog, areas).select("area_id", "series_id", "alias"), "area_id")
    missing = candidates.join(present.select("release", "series_id"), ["release", "series_id"], "left_anti")
    tagged = missing.select("series_id", "release", "area_id", "alias", F.lit(False).alias("has_value")).unionByName(
        present.select(
            "series_id", "release", F.lit(None).cast("bigint").alias("area_id"), F.lit(None).cast("string").alias("alias"),
            F.lit(True).alias("has_value"),
        )
    )
    earlier = Window.partitionBy("series_id").orderBy("release").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("has_value"), F.col("release"))).over(earlier)
    return tagged.select("*", last.alias("last_release")).where(~F.col("has_value")).select(
        "area_id", "release", "series_id", "alias", "last_release"
    )
