"""Jobs over a small made-up feed whose expected rows are written out here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthlens import cli
from monthlens.plans import jobs

LOADED = dt.datetime(2025, 1, 5)
AREA, RELEASE = 1, "2025-01"
#: Yearly values of two parts and their total; every year has one month.
YEARS = {"PA": [10, 20, 10, 11, 50], "PB": [None, 10, 10, 10, 10], "TOT": [100, 100, 200, 200, 200]}
#: Columns of the tables that no job under test reads.
UNUSED = {
    "series_catalog": {
        "total_series_id": "string", "description": "string", "unit": "string", "first_period": "string", "updated_at": "timestamp_ntz",
    },
    "areas": {"area_name": "string", "country_code": "string", "opened_at": "timestamp_ntz"},
}


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    rows = [
        (1, RELEASE, f"{2001 + i}-01", series, "d", None if v is None else str(v), "u", LOADED)
        for series, values in YEARS.items()
        for i, v in enumerate(values)
    ]
    rows += [
        rows[0],  # a repeated row
        (1, RELEASE, "2001-01", "TOT", "d", "100.0", "u", LOADED),  # the same number, written otherwise
        (1, RELEASE, "2001/02", "PA", "d", "7", "u", LOADED),  # malformed period
        (1, RELEASE, "2001-02\n", "PA", "d", "7", "u", LOADED),
        (1, RELEASE, "2001-02", "PA", "d", "n/a", "u", LOADED),  # malformed value
        (1, RELEASE, "2003-04", "NEW", "d", "1", "kg", LOADED),  # not in the catalog
        (1, RELEASE, "2003-07", "NEW", "d", "2", "kg", LOADED),
        (1, RELEASE, "2003-07", "NEW", "d", "3", "t", LOADED),  # a conflicting value
    ]
    kept = "extract_id long, release string, period string, series_id string, series_description string, value string, unit string, loaded_at timestamp_ntz"
    prices = [(9, RELEASE, f"{2001 + i}-01", "PX", "d", str(v), "u", LOADED) for i, v in enumerate([1, 2, 1, 2, 5])]
    catalog = [("PA", AREA, "part", "AA", "monthly"), ("PB", AREA, "part", "aa", "monthly"), ("TOT", None, "total", "NAT", "monthly"), ("PX", None, "driver", "PRICE", "monthly")]
    body = '{"response": {"total": 3, "data": [%s]}}' % ", ".join(
        '{"period": "%s", "seriesId": "%s", "value": %s}' % r
        for r in [("2001-01", "PA", '"10"'), ("2002-01", "PA", '"21"'), ("2009-01", "PA", '"1"')]
    )
    fetches = [(1, LOADED, RELEASE, 200, ["PA"], body), (2, LOADED, RELEASE, 200, ["PA"], body), (3, LOADED, RELEASE, 503, ["PB"], "{}")]
    for name, data, schema in [
        ("observations", rows, kept),
        ("price_records", prices, kept),
        ("series_catalog", catalog, "series_id string, area_id long, role string, alias string, frequency string"),
        ("areas", [(AREA, "TOT", "PX", "CRD")], "area_id long, total_series_id string, driver_series_id string, commodity string"),
        ("responses", fetches, "response_id long, fetched_at timestamp_ntz, release string, http_status int, requested_series array<string>, body string"),
    ]:
        table = spark.createDataFrame(data, schema)
        table = table.withColumns({c: F.lit(None).cast(kind) for c, kind in UNUSED.get(name, {}).items()})
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_quality_of_the_feed(spark, feed):
    assert rows(jobs.malformed_counts(spark, feed), "row_count", "bad_period", "bad_value", "missing_value") == [(23, 2, 1, 1)]
    assert jobs.drop_repeated_rows(spark, feed).count() == 22
    assert rows(jobs.conflicting_values(spark, feed), "series_id", "n_rows", "n_values", "min_value", "max_value") == [("NEW", 2, 2, 2.0, 3.0)]
    assert rows(jobs.uncatalogued_series(spark, feed), "series_id", "row_count") == [("NEW", 3)]
    assert rows(jobs.scan_series_select(spark, feed), "series_id").count(("PA",)) == 7
    assert rows(jobs.failed_fetches(spark, feed), "http_status", "fetches", "distinct_bodies") == [(200, 2, 1), (503, 1, 1)]
    assert rows(jobs.quarantine_observations(spark, feed), "period", "bad_field") == [("2001-02", "value"), ("2001-02\n", "period"), ("2001/02", "period")]


def test_series_gaps_proposals_and_reconciliation(spark, feed):
    gaps = [r for r in rows(jobs.series_gaps(spark, feed), "series_id", "gap_start", "gap_end", "months") if r[0] == "NEW"]
    assert gaps == [("NEW", dt.date(2003, 5, 1), dt.date(2003, 6, 1), 2)]
    assert [tuple(r) for r in jobs.catalog_proposals(spark, feed).collect()] == [("NEW", 1, AREA, "TOT", "kg", "2003-04")]
    found = rows(jobs.reconcile_responses(spark, feed), "period", "issue", "response_value", "feed_min")
    assert [(p.year, *rest) for p, *rest in found] == [
        (2002, "different", 21.0, 20.0), (2003, "missing_in_response", None, 10.0), (2004, "missing_in_response", None, 11.0),
        (2005, "missing_in_response", None, 50.0), (2009, "missing_in_feed", 1.0, None),
    ]


def test_loading_twice_keeps_the_first_result_readable(spark, feed):
    first = jobs.load_observations(spark, feed)
    assert "bad_field" not in first.columns
    assert jobs.load_observations(spark, feed).count() == first.count() == 20


def test_wide_table_and_chart_points(spark, feed):
    wide = {r["year"]: r["volumes"] for r in jobs.reshape_wide(spark, feed).collect()}
    assert wide[2001] == {"AA": 10.0, "NAT": 100.0} and wide[2002] == {"AA": 20.0, "aa": 10.0, "NAT": 100.0}
    points = rows(jobs.volume_chart_feed(spark, feed), "series_id", "period", "value")
    assert len(points) == 15 and ("PB", dt.date(2001, 1, 1), None) in points


def test_swing_statistics(spark, feed):
    # growth of PA: 100, -50, 10 and 354.55 percent
    means = dict(rows(jobs.mean_abs_growth(spark, feed), "series_id", "mean_abs_growth"))
    assert means == pytest.approx({"PA": 128.6364, "PB": 0.0, "TOT": 25.0}, abs=1e-3)
    spread = dict(rows(jobs.stddev_abs_growth(spark, feed), "series_id", "stddev_abs_growth"))
    assert spread == pytest.approx({"PA": 155.0411, "PB": 0.0, "TOT": 50.0}, abs=1e-3)


def test_outlier_study(spark, feed):
    joined = rows(jobs.join_parts_total(spark, feed), "series_id", "year", "part_volume", "total_volume")
    assert len(joined) == 10 and joined[:2] == [("PA", 2001, 10.0, 100.0), ("PA", 2002, 20.0, 100.0)]
    shares = {r[:2]: r[2:] for r in rows(jobs.exploration_yearly_shares(spark, feed), "series_id", "year", "share_pct", "combined_pct", "growth_pct")}
    assert shares["PA", 2003] == (5.0, 10.0, -50.0) and shares["PB", 2001] == (None, None, None)
    flagged = [r[:2] for r in rows(jobs.outlier_report(spark, feed), "series_id", "year", "threshold") if r[2]]
    assert flagged == [("PA", 2005), ("TOT", 2003)]
    assert rows(jobs.screen_threshold(spark, feed), "year") == [(2003,), (2005,)]
    assert rows(jobs.screen_loose(spark, feed), "year") == [(2003,), (2005,)]
    assert rows(jobs.screen_strict(spark, feed), "year") == []


def test_reports(spark, feed):
    report = jobs.yearly_share_report(spark, feed)
    ordered = [tuple(r) for r in report.orderBy("row_id").select("row_id", "year", "series_id").collect()]
    assert ordered[:4] == [(0, 2001, "PA"), (1, 2001, "PB"), (2, 2001, "TOT"), (3, 2002, "PA")]
    wide = jobs.area_report_files(spark, feed).orderBy("row_id").collect()
    # both parts have the alias aa but for its case, so they go by their ids
    assert wide[0]["header"][:7] == ["Year", "PA_Vol", "PB_Vol", "NAT_Vol", "PA_Pct", "PB_Pct", "Combined_Pct"]
    assert (wide[1]["volume"], wide[1]["share_pct"], wide[1]["combined_pct"]) == ([20.0, 10.0, 100.0], [20.0, 10.0], 30.0)
    assert wide[4]["growth_pct"] == [354.55, 0.0, 0.0] and wide[4]["threshold"] == [True, False, False]


def test_end_to_end_report_reads_the_responses(spark, feed):
    report = jobs.end_to_end_report(spark, feed)
    assert rows(report.where("series_id = 'PA'"), "year", "volume") == [(2001, 10.0), (2002, 21.0), (2009, 1.0)]


def test_studies(spark, feed):
    parts = {r[:2]: r[2:] for r in rows(jobs.growth_contributions(spark, feed), "series_id", "year", "contribution_points", "total_growth_pct")}
    assert parts["PA", 2003] == (-10.0, 100.0) and parts["PB", 2002] == (None, 0.0)
    local = {r[:2]: r[2:] for r in rows(jobs.local_outliers(spark, feed), "series_id", "year", "local_mean", "local_outlier")}
    assert local["PA", 2005] == (pytest.approx(30.0), True) and local["PA", 2001] == (pytest.approx(75.0), False)
    swings = {r[0]: r[1:] for r in rows(jobs.swings_by_maturity(spark, feed), "maturity", "growth_count", "mean_abs_growth", "median_abs_growth")}
    assert swings[1] == pytest.approx((2, 50.0, 50.0)) and swings[4][0] == 1
    found = {r["series_id"]: r for r in jobs.findings_report(spark, feed).collect()}
    assert (found["PA"]["peak_year"], found["PA"]["last_share_pct"], found["PA"]["outlier_years"]) == (2005, 25.0, [])
    assert (found["PA"]["best_lag"], found["PB"]["best_corr"]) == (3, None)


def test_options_on_the_command_line(spark, feed, tmp_path):
    out = str(tmp_path / "detail")
    cli.main(["lagged_detail", feed, "--lags", "2", "--start-year", "2004", "--out", out])
    detail = spark.read.parquet(out)
    assert rows(detail, "period", "price", "price_lag2") == [(dt.date(2004, 1, 1), 2.0, 2.0), (dt.date(2005, 1, 1), 5.0, 1.0)]
    with pytest.raises(SystemExit):
        cli.main(["series_gaps", feed, "--lags", "2"])
