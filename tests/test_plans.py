"""Physical plans: pruned scans, no cartesian products, no Python, no extra shuffles."""

from __future__ import annotations

import os
import re

import pytest

from monthlens.cli import JOBS
from monthlens.operators import yearly as yr
from monthlens.plans.pipeline import EditionPipeline

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["yearly_metrics", "lag_correlation_summary", "outlier_report", "merge_release_updates", "pivot_mean", "latest_n"],
)
def test_no_cartesian_products_or_python(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    assert not [f for f in FORBIDDEN if f in plan]


def test_raw_scan_reads_only_the_needed_columns(spark, small_dir):
    stats = EditionPipeline(spark, small_dir, materialize=False).stats
    scans = [line for line in _plan(stats).splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1)
    assert [c.split("#")[0] for c in columns.split(",")] == ["release", "period", "series_id", "value"]
    assert "RLIKE" in scans[0]


def test_yearly_means_need_no_shuffle(spark, small_dir):
    p = EditionPipeline(spark, small_dir)
    assert "Exchange" not in _plan(p.yearly) and "Exchange" not in _plan(p.raw_yearly)


def test_years_are_combined_before_their_only_shuffle(spark, small_dir):
    plan = _plan(EditionPipeline(spark, small_dir, materialize=False).years)
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.split("Exchange")[1]  # below the shuffle


def _longest_method(df) -> int:
    """Bytes of the longest method that Spark generates for a plan; above 8,000 Java never compiles it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows no code before it runs
    try:
        code = df.select("*")._jdf.queryExecution().explainString(mode)
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def test_generated_methods_are_short_enough_to_be_compiled(spark, small_dir):
    assert _longest_method(EditionPipeline(spark, small_dir, materialize=False).years) < 8000


def test_number_texts_are_short_enough_to_be_compiled(spark, small_dir):
    assert _longest_method(JOBS["format_numbers"](spark, small_dir)) < 8000


def test_jobs_on_years_keep_no_months(spark, small_dir):
    p = EditionPipeline(spark, small_dir, yearly_only=True)
    assert p.years.columns == ["release", "series_id", "year", "volume", "raw_volume"]
    assert "months" not in _plan(p.years)


@pytest.mark.parametrize("name", ["point_in_time_panel", "production_trend_test"])
def test_current_values_shuffle_the_feed_once(spark, small_dir, name):
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(JOBS[name](spark, small_dir)))
    assert len([e for e in exchanges if "period" in e]) == 1


def test_repeated_rows_are_dropped_without_a_hash_table(spark, small_dir):
    plan = _plan(JOBS["drop_repeated_rows"](spark, small_dir))
    assert "HashAggregate" not in plan and plan.count("Exchange") == 1


def test_reconciliation_joins_stored_records(spark, small_dir):
    assert "from_json" not in _plan(JOBS["reconcile_responses"](spark, small_dir))


def test_edition_windows_reuse_one_partitioning(spark, small_dir):
    p = EditionPipeline(spark, small_dir)
    plan = _plan(yr.yearly_metrics(p.yearly_rows, p.members))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keyed = [e for e in exchanges if e.startswith("area_id")]
    assert keyed, "rows are repartitioned by edition"
    assert not [e for e in keyed if "series_id" in e], "series windows add no shuffle"
    assert "Window" in plan


def test_series_selection_scans_the_feed_once(spark, small_dir):
    plan = _plan(JOBS["scan_series_select"](spark, small_dir))
    assert plan.count("FileScan parquet") == 2 and "LeftSemi" in plan  # the feed and the catalog


def test_uncatalogued_series_counts_raw_rows_by_hashing(spark, small_dir):
    plan = _plan(JOBS["uncatalogued_series"](spark, small_dir))
    assert re.search(r"HashAggregate\(keys=\[series_id#\d+, release#\d+\], functions=\[partial_count", plan)


@pytest.mark.parametrize("name", ["pivot_mean", "pivot_sum", "driver_lags", "reshape_wide"])
def test_months_are_dealt_to_editions_as_whole_years(spark, small_dir, name):
    exchanges = [line for line in _plan(JOBS[name](spark, small_dir)).splitlines() if "Exchange hashpartitioning(area_id" in line]
    assert exchanges
    assert not [line for line in exchanges if "period" in line]
    assert "inline(" in _plan(JOBS[name](spark, small_dir)).split("Exchange hashpartitioning(area_id")[0]  # above the shuffle


def test_chart_points_are_sorted_by_year(spark, small_dir):
    from monthlens.plans.jobs import chart_points

    plan = _plan(chart_points(EditionPipeline(spark, small_dir)))
    ranges = [line for line in plan.splitlines() if "rangepartitioning" in line]
    assert len(ranges) == 1 and "year" in ranges[0]
