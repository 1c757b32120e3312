"""Semantics of the analytics on small tables built here, with odd rows."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from monthlens.functions import text
from monthlens.operators import quality as q
from monthlens.operators import yearly as yr
from monthlens.operators.editions import panel
from monthlens.plans.pipeline import EditionPipeline
from monthlens.sources import feeds, responses as resp, sinks

AREA = 7


def _catalog(spark, parts):
    rows = [(s, AREA, "part", a) for s, a in parts] + [("TOT", None, "total", "NAT"), ("PX", None, "driver", "PRICE")]
    return spark.createDataFrame(rows, "series_id string, area_id bigint, role string, alias string")


def _areas(spark, driver="PX"):
    return spark.createDataFrame([(AREA, "TOT", driver)], "area_id bigint, total_series_id string, driver_series_id string")


def _typed(spark, rows, release="2025-01"):
    data = [(release, s, dt.date(y, m, 1), None if v is None else float(v)) for s, y, m, v in rows]
    return spark.createDataFrame(data, "release string, series_id string, period date, value double")


def _pipeline(spark, rows, parts=(("P1", "AA"),), prices=None):
    typed = _typed(spark, rows)
    p = EditionPipeline(spark, None, typed=typed, catalog=_catalog(spark, parts), areas=_areas(spark))
    if prices is not None:
        p.prices = _typed(spark, [("PX", y, m, v) for y, m, v in prices]).withColumnRenamed("value", "price")
    return p


def _by_year(df, col, series):
    return {r["year"]: r[col] for r in df.where(F.col("series_id") == series).collect()}


def _yearly_series(values, start=2001, series="P1"):
    return [(series, start + i, 1, v) for i, v in enumerate(values) if v is not None]


def test_growth_gaps_flags_and_zscores(spark):
    rows = _yearly_series([None, 100, 110, 99, 198, 198]) + _yearly_series([5] * 6, series="TOT")
    p = _pipeline(spark, rows)
    g = yr.edition_year_grid(p.yearly_rows, p.members)
    growth = _by_year(g, "growth_pct", "P1")
    assert [growth[y] for y in range(2001, 2007)][:2] == [None, None]
    assert [round(growth[y], 6) for y in range(2003, 2007)] == [10.0, -10.0, 100.0, 0.0]
    assert [_by_year(g, "threshold", "P1")[y] for y in range(2001, 2007)] == [False] * 4 + [True, False]
    z = _by_year(g, "zscore", "P1")
    assert z[2001] is None and z[2002] is None
    assert [round(z[y], 2) for y in range(2003, 2007)] == [-0.43, -0.43, 1.49, -0.64]
    assert _by_year(g, "volume", "P1")[2001] is None


def test_zero_base_and_missing_years(spark):
    rows = _yearly_series([4, 0, 2, None, 3, 6]) + _yearly_series([5] * 6, series="TOT")
    g = yr.edition_year_grid(*(lambda p: (p.yearly_rows, p.members))(_pipeline(spark, rows)))
    growth = _by_year(g, "growth_pct", "P1")
    assert [growth[y] for y in range(2001, 2007)] == [None, -100.0, None, None, None, 100.0]
    assert not any(_by_year(g, "threshold", "P1").values())
    assert all(v is None for v in _by_year(g, "zscore", "P1").values())


def test_year_absent_from_whole_edition_is_skipped(spark):
    rows = [("P1", 2001, 1, 10.0), ("P1", 2003, 1, 20.0), ("TOT", 2001, 1, 1.0), ("TOT", 2003, 1, 1.0)]
    p = _pipeline(spark, rows)
    g = yr.edition_year_grid(p.yearly_rows, p.members)
    assert _by_year(g, "growth_pct", "P1") == {2001: None, 2003: 100.0}


def test_shares_with_a_missing_part(spark):
    rows = [("P1", 2001, 1, 1.0), ("P2", 2002, 1, 4.0), ("TOT", 2001, 1, 10.0), ("TOT", 2002, 1, 0.0)]
    p = _pipeline(spark, rows, parts=(("P1", "AA"), ("P2", "BB")))
    g = yr.edition_year_grid(p.yearly_rows, p.members)
    assert _by_year(g, "share_pct", "P1") == {2001: 10.0, 2002: None}
    assert _by_year(g, "share_pct", "P2") == {2001: None, 2002: None}
    assert _by_year(g, "share_pct", "TOT") == {2001: None, 2002: None}
    assert set(_by_year(g, "combined_pct", "TOT").values()) == {None}


def test_yearly_mean_is_mean_of_monthly_means(spark):
    # January has a repeated row, so the raw mean and the mean of months differ.
    rows = [("P1", 2001, 1, 1.0), ("P1", 2001, 1, 1.0), ("P1", 2001, 2, 4.0), ("TOT", 2001, 1, 2.0)]
    p = _pipeline(spark, rows)
    assert _by_year(p.yearly_rows, "volume", "P1") == {2001: 2.5}
    assert _by_year(p.raw_yearly_rows, "volume", "P1") == {2001: 2.0}


def test_pivot_mean_and_sum_on_duplicates_and_nulls(spark):
    rows = [("P1", 2001, 1, 1.0), ("P1", 2001, 1, 3.0), ("P1", 2001, 2, None), ("TOT", 2001, 1, 2.0), ("TOT", 2001, 2, 5.0)]
    p = _pipeline(spark, rows)
    mean = {r["period"].month: r["vols"] for r in panel(p.monthly_rows, "period", "value").collect()}
    total = {r["period"].month: r["vols"] for r in panel(p.monthly_sum_rows, "period", "value").collect()}
    assert mean == {1: {"P1": 2.0, "TOT": 2.0}, 2: {"TOT": 5.0}}
    assert total == {1: {"P1": 4.0, "TOT": 2.0}, 2: {"P1": 0.0, "TOT": 5.0}}


def test_nan_text_is_malformed_not_averaged(spark):
    raw = spark.createDataFrame(
        [(1, "2025-01", "2001-01", "P1", None, v, "u", dt.datetime(2025, 1, 1)) for v in ["1", "NaN", "3"]],
        "extract_id bigint, release string, period string, series_id string, series_description string, "
        "value string, unit string, loaded_at timestamp_ntz",
    )
    monthly = feeds.monthly_means(feeds.typed_rows(raw))
    assert [r["value"] for r in monthly.collect()] == [2.0]


def test_latest_n_breaks_ties_by_series(spark):
    rows = spark.createDataFrame(
        [(AREA, "r", "B", dt.date(2001, m, 1), 1.0) for m in (1, 2)] + [(AREA, "r", "A", dt.date(2001, m, 1), 1.0) for m in (1, 2)],
        "area_id bigint, release string, series_id string, period date, value double",
    )
    got = [(r["series_id"], r["period"].month, r["rank"]) for r in q.latest_n(rows, 3).orderBy("rank").collect()]
    assert got == [("A", 2, 1), ("B", 2, 2), ("A", 1, 3)]


def test_csv_round_trip_keeps_nulls_and_flags(spark, tmp_path):
    schema = "row_id int, name string, volume double, threshold boolean"
    df = spark.createDataFrame([(0, "a", None, True), (1, None, 1.5e7, False)], schema)
    path = str(tmp_path / "report")
    sinks.write_csv(df, path)
    text = "".join(open(f).read() for f in sorted((tmp_path / "report").glob("part-*.csv")))
    assert "True" in text and "False" in text and "true" not in text
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def _responses(spark, bodies, status=200):
    rows = [(i, dt.datetime(2025, 1, 1 + i), "2025-01", status, ["X"], b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "response_id bigint, fetched_at timestamp_ntz, release string, http_status int, "
        "requested_series array<string>, body string",
    )


def _body(records, total=None, pretty=False):
    env = {"request": {}, "response": {"total": total or len(records), "data": records}, "apiVersion": "x"}
    return json.dumps(env, indent=2 if pretty else None, ensure_ascii=True)


REC = {"period": "2001-01", "seriesId": "P1", "seriesDescription": "Área ß", "value": "1.5", "unit": "u"}


def test_response_layouts_parse_alike(spark):
    bodies = [_body([REC]), _body([REC, dict(REC, value=None)], pretty=True)]
    got = resp.scan_records(_responses(spark, bodies)).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"], r["value"], r["series_description"]) for r in got] == [
        (0, 0, "1.5", "Área ß"),
        (1, 0, "1.5", "Área ß"),
        (1, 1, None, "Área ß"),
    ]


def test_successful_response_without_data_fails(spark):
    # A made-up error body saved with a success status.
    bad = _responses(spark, [_body([REC]), json.dumps({"error": "x"})])
    with pytest.raises(Exception, match="without response.data"):
        resp.scan_records(bad).collect()
    failed = _responses(spark, [json.dumps({"error": {"code": 503, "message": "busy"}})], status=503)
    assert resp.scan_records(failed).count() == 0


def test_malformed_record_text_fails_cleaning(spark):
    bodies = [_body([dict(REC, value="1,5")])]
    with pytest.raises(Exception, match="malformed value"):
        resp.clean_records(resp.scan_records(_responses(spark, bodies))).collect()


def test_latest_fetch_prefers_newest_then_smallest_position(spark):
    bodies = [_body([dict(REC, value="1")]), _body([dict(REC, value="2"), dict(REC, value="3")])]
    records = resp.clean_records(resp.scan_records(_responses(spark, bodies)))
    got = resp.latest_fetch(records).collect()
    assert [(r["value"], r["response_id"], r["position"]) for r in got] == [(2.0, 1, 0)]


def test_truncated_responses(spark):
    bodies = [_body([REC, dict(REC, period="2000-12")], total=5), _body([REC])]
    got = resp.truncated(_responses(spark, bodies)).collect()
    assert [(r["response_id"], r["reported_total"], r["returned"], r["missing"], r["oldest_period"]) for r in got] == [
        (0, 5, 2, 3, "2000-12")
    ]


def test_series_scores_bridge_gaps_per_series(spark):
    yearly = spark.createDataFrame(
        [Row(release="r", series_id="S", year=y, volume=v) for y, v in [(2001, 10.0), (2003, 20.0), (2004, 10.0)]]
    )
    got = {r["year"]: r["growth_pct"] for r in yr.series_scores(yearly).collect()}
    assert got == {2001: None, 2003: 100.0, 2004: -50.0}


def test_yearly_mean_does_not_depend_on_partitioning(spark):
    # Twelve two-decimal months whose exact mean is a decimal tie at two places.
    months = [65.52, 65.53] * 6
    rows = [("r", "S", dt.date(2001, m + 1, 1), v) for m, v in enumerate(months)]
    df = spark.createDataFrame(rows, "release string, series_id string, period date, value double")
    results = set()
    for parts in (1, 3, 12):
        shuffled = df.repartition(parts).sortWithinPartitions(F.rand(parts))
        results.add(feeds.yearly_means(shuffled).first()["volume"])
    assert len(results) == 1
    ordered = 0.0
    for v in sorted(months):
        ordered += v
    assert results == {ordered / 12}


def test_missing_parts_report_the_last_release_that_had_them(spark):
    from monthlens.operators.editions import missing_parts

    rows = [("P1", 2001, 1, 1.0), ("P2", 2001, 1, 1.0), ("TOT", 2001, 1, 5.0)]
    data = [(rel, s, dt.date(y, m, 1), v) for rel in ("2025-01", "2025-02") for s, y, m, v in rows]
    data = [r for r in data if not (r[0] == "2025-02" and r[1] == "P2")]
    typed = spark.createDataFrame(data, "release string, series_id string, period date, value double")
    parts = (("P1", "AA"), ("P2", "BB"), ("P3", "CC"))
    p = EditionPipeline(spark, None, typed=typed, catalog=_catalog(spark, parts), areas=_areas(spark))
    present = p.yearly.select("release", "series_id").distinct()
    got = sorted((r["release"], r["series_id"], r["last_release"]) for r in missing_parts(present, p.members, p.catalog, p.areas).collect())
    assert got == [("2025-01", "P3", None), ("2025-02", "P2", "2025-01"), ("2025-02", "P3", None)]


def test_a_final_line_break_is_malformed(spark):
    rows = [("2021-04\n", "12"), ("2021-04", "12\n"), ("2021-04", "\n12"), ("2021-04", "12")]
    raw = spark.createDataFrame(rows, "period string, value string")
    found = raw.select(text.parse_period("period").isNull(), text.parse_value("value").isNull(), text.bad_field("period", "value")).collect()
    assert [tuple(r) for r in found] == [(True, False, "period"), (False, True, "value"), (False, True, "value"), (False, False, None)]


def test_a_malformed_record_fails_whatever_is_read(spark):
    schema = "response_id long, position int, release string, period string, series_id string, series_description string, value string, unit string, fetched_at timestamp"
    record = lambda value: (1, 0, "2025-01", "2024-12", "S", None, value, "u", None)
    assert resp.clean_records(spark.createDataFrame([record("1"), record(None)], schema)).count() == 2
    with pytest.raises(Exception, match="malformed value"):
        resp.clean_records(spark.createDataFrame([record("1"), record("NA")], schema)).count()
