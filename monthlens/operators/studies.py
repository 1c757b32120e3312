"""Studies on top of the yearly metrics: findings, contributions, local outliers, maturity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthlens.functions.numeric import percent_change, percent_of
from monthlens.operators.editions import EDITION, explode_roster, lookup
from monthlens.operators.outliers import STRICT_Z
from monthlens.operators.yearly import DEFAULT_FACTOR, edition_year_panel


def findings(metrics: DataFrame, correlations: DataFrame) -> DataFrame:
    """Per edition and series: final share, sharpest year, outlier years and strongest price lag.

    An outlier year is one that both the threshold flag and the strict z-score
    mark. Ties go to the earliest year and the smallest lag.
    """
    swing = F.struct((-F.abs("growth_pct")).alias("size"), "year", "growth_pct", "zscore")
    both = F.col("threshold") & (F.abs("zscore") > STRICT_Z)
    series = metrics.groupBy(*EDITION, "series_id").agg(
        F.max("year").alias("last_year"),
        F.max_by("share_pct", "year").alias("last_share_pct"),
        F.min(F.when(F.col("growth_pct").isNotNull(), swing)).alias("peak"),
        F.array_sort(F.collect_list(F.when(both, F.col("year")))).alias("outlier_years"),
    )
    strongest = F.min(F.struct((-F.abs("corr")).alias("size"), "lag", "corr")).alias("best")
    best = correlations.where(F.col("corr").isNotNull()).groupBy(*EDITION, "series_id").agg(strongest)
    return series.join(best, [*EDITION, "series_id"], "left").select(
        *EDITION,
        "series_id",
        "last_year",
        "last_share_pct",
        F.col("peak.year").alias("peak_year"),
        F.col("peak.growth_pct").alias("peak_growth_pct"),
        F.col("peak.zscore").alias("peak_zscore"),
        "outlier_years",
        F.col("best.lag").alias("best_lag"),
        F.col("best.corr").alias("best_corr"),
    )


def growth_contributions(yearly_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Each part's change as a percentage of the total in the edition's previous year."""
    rows = explode_roster(edition_year_panel(yearly_rows, members)).where(F.col("role") == "part")
    before = lookup("prev_vols", "total_id")
    change = lookup("vols", "series_id") - lookup("prev_vols", "series_id")
    return rows.select(
        *EDITION,
        "series_id",
        "year",
        percent_of(change, before).alias("contribution_points"),
        percent_change(lookup("vols", "total_id"), before).alias("total_growth_pct"),
    )


def local_outliers(grid: DataFrame, reach: int = 2, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Flag absolute growth above ``factor`` times its mean in the ``reach`` edition years on either side."""
    by_year = Window.partitionBy(*EDITION, "series_id").orderBy("year")
    swing = F.abs("growth_pct")
    sides = [by_year.rowsBetween(-reach, -1), by_year.rowsBetween(1, reach)]
    total = sum((F.coalesce(F.sum(swing).over(w), F.lit(0.0)) for w in sides), F.lit(0.0))
    mean = F.try_divide(total, sum((F.count(swing).over(w) for w in sides), F.lit(0)))
    return grid.select(*EDITION, "series_id", "year", "growth_pct", mean.alias("local_mean")).withColumn(
        "local_outlier", F.coalesce(swing > F.lit(factor) * F.col("local_mean"), F.lit(False))
    )


def swings_by_maturity(grid: DataFrame, areas: DataFrame) -> DataFrame:
    """Absolute growth of the parts by years since each series' first yearly mean, per commodity."""
    began = F.min(F.when(F.col("volume").isNotNull(), F.col("year"))).over(Window.partitionBy(*EDITION, "series_id"))
    swings = (
        grid.where(F.col("role") == "part")
        .withColumn("maturity", (F.col("year") - began).cast("int"))
        .where(F.col("growth_pct").isNotNull())
        .join(areas.select("area_id", "commodity"), "area_id")
        .select("commodity", "maturity", F.abs("growth_pct").alias("swing"))
    )
    keys = ["commodity", "maturity"]
    # equal swings are counted once, so every later step works on fewer rows
    counted = swings.groupBy(*keys, "swing").agg(F.count(F.lit(1)).alias("n"))
    means = counted.groupBy(*keys).agg(
        F.sum("n").alias("growth_count"), (F.sum(F.col("swing") * F.col("n")) / F.sum("n")).alias("mean_abs_growth")
    )
    return means.join(exact_medians(counted, keys, "swing", "n"), keys).select(
        *keys, "growth_count", "mean_abs_growth", F.col("median").alias("median_abs_growth")
    )


def exact_medians(counted: DataFrame, keys: list[str], value: str, n: str) -> DataFrame:
    """Exact ``median`` per key of non-negative values given with their counts.

    Values are counted in narrow ranges first, a bounded number per key. Only
    the ranges that hold the middle are then ordered, so no task sorts a whole
    key, however many rows it has.
    """
    ranged = counted.withColumn("_range", F.when(F.col(value) > 0, F.floor(F.log2(value) * 64)).otherwise(F.lit(-100_000)))
    order = Window.partitionBy(*keys).orderBy("_range")
    sizes = ranged.groupBy(*keys, "_range").agg(F.sum(n).alias("_size"))
    sizes = sizes.select(
        *keys,
        "_range",
        (F.sum("_size").over(order) - F.col("_size")).alias("_before"),
        F.sum("_size").over(order).alias("_upto"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_all"),
    )
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = sizes.where((F.col("_before") < high) & (F.col("_upto") >= low)).drop("_upto")
    inside = Window.partitionBy(*keys, "_range").orderBy(value)
    placed = ranged.join(middle, [*keys, "_range"]).withColumn("_upto", F.col("_before") + F.sum(n).over(inside))
    holds = lambda rank: (F.col("_upto") - F.col(n) < rank) & (F.col("_upto") >= rank)
    return placed.groupBy(*keys).agg(
        ((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias("median")
    )


def leading_parts(grid: DataFrame) -> DataFrame:
    """Spans of edition years led by one part: the one with the greatest yearly mean, the first by name on a tie.

    Years in which no part has a mean are passed over and don't end a span.
    """
    first = F.struct((-F.col("volume")).alias("size"), "series_id", "share_pct")
    leaders = grid.where((F.col("role") == "part") & F.col("volume").isNotNull()).groupBy(*EDITION, "year").agg(F.min(first).alias("lead"))
    years = Window.partitionBy(*EDITION).orderBy("year")
    passed = F.coalesce((F.lag("lead.series_id").over(years) != F.col("lead.series_id")).cast("int"), F.lit(0))
    spans = leaders.withColumn("passed", passed).withColumn("span", F.sum("passed").over(years))
    return spans.groupBy(*EDITION, "span").agg(
        F.min("year").alias("from_year"),
        F.max("year").alias("to_year"),
        F.first("lead.series_id").alias("series_id"),
        F.max_by("lead.share_pct", "year").alias("share_pct"),
    ).drop("span")


def overturned_findings(findings: DataFrame) -> DataFrame:
    """Findings that differ from those of the area's previous edition, for series that both hold."""
    before = F.lag("release").over(Window.partitionBy("area_id").orderBy("release"))
    editions = findings.select(*EDITION).distinct().withColumn("previous_release", before)
    told = ["outlier_years", "peak_year", "best_lag"]
    previous = findings.select("area_id", F.col("release").alias("previous_release"), "series_id", *(F.col(c).alias(f"previous_{c}") for c in told))
    both = findings.join(editions, EDITION).join(previous, ["area_id", "previous_release", "series_id"])
    same = [F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in told]
    return both.where(~(same[0] & same[1] & same[2])).select(
        *EDITION, "previous_release", "series_id",
        F.array_except("outlier_years", "previous_outlier_years").alias("new_outlier_years"),
        F.array_except("previous_outlier_years", "outlier_years").alias("dropped_outlier_years"),
        "peak_year", "previous_peak_year", "best_lag", "previous_best_lag",
    )


def trend_test(yearly: DataFrame) -> DataFrame:
    """Whether yearly means rise or fall over a series' history, by the ranks of all pairs of years.

    ``slope`` is the median slope of all pairs (Theil and Sen), ``zscore`` that of
    the rank test (Mann and Kendall). Means that agree to nine digits are tied. A
    series has at most as many years as the calendar, so its pairs stay in one row.
    """
    gathered = yearly.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("year", "volume"))).alias("y"))
    tied = lambda a, b: F.abs(a["volume"] - b["volume"]) <= 1e-9 * F.greatest(F.abs(a["volume"]), F.abs(b["volume"]))
    pairs = lambda of: F.flatten(F.transform("y", lambda a: F.transform(F.filter("y", lambda b: b["year"] > a["year"]), lambda b: of(a, b))))
    add = lambda array, start: F.aggregate(array, F.lit(start), lambda total, x: total + x)
    rises = pairs(lambda a, b: F.when(tied(a, b), 0).when(b["volume"] > a["volume"], 1).otherwise(-1).cast("long"))
    like = F.transform("y", lambda a: F.size(F.filter("y", lambda b: tied(a, b))).cast("double"))
    n = F.col("years").cast("double")
    scored = gathered.select(
        "series_id",
        F.size("y").alias("years"),
        F.array_sort(pairs(lambda a, b: (b["volume"] - a["volume"]) / (b["year"] - a["year"]))).alias("slopes"),
        F.aggregate(rises, F.lit(0).cast("long"), lambda total, x: total + x).alias("score"),
        # a group of t ties takes t(t-1)(2t+5) off: (t-1)(2t+5) for each of its years
        add(F.transform(like, lambda t: (t - 1) * (2 * t + 5)), 0.0).alias("ties"),
    )
    middle = lambda at: F.get("slopes", F.floor(at).cast("int"))
    pairs_count = F.size("slopes")
    slope = (middle((pairs_count - 1) / 2) + middle(pairs_count / 2)) / 2
    spread = F.sqrt((n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18)
    zscore = F.when(F.col("score") == 0, 0.0).otherwise(F.try_divide(F.col("score") - F.signum("score"), spread))
    return scored.select("series_id", "years", slope.alias("slope"), "score", zscore.alias("zscore")).withColumn(
        "trend", F.when(F.col("zscore") > 1.96, "rising").when(F.col("zscore") < -1.96, "falling").otherwise("none")
    )
