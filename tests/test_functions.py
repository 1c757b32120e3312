"""Column expressions: parsing, exact rounding, display text and correlation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthlens.functions import (
    bad_field,
    fixed_text,
    flag_text,
    parse_period,
    parse_value,
    pearson,
    percent_text,
    period_is_valid,
    round_half_even,
    value_is_valid,
)


def _eval(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_value_accepts_plain_numbers(spark):
    texts = ["1e3", ".055", " 2 ", "", "   ", None, "+4.5", "-0.25", "1.5E-2", "0", "7"]
    assert _eval(spark, texts, parse_value) == [1000.0, 0.055, 2.0, None, None, None, 4.5, -0.25, 0.015, 0.0, 7.0]
    assert all(_eval(spark, texts, value_is_valid))


def test_parse_value_rejects_malformed_text(spark):
    # Malformed texts as a feed may deliver them; the minus sign is U+2212.
    texts = ["NA", "NaN", "1,204.5", "1d", "−0.4", "2.1.3", "null", "--", "#VALUE!", "n/a", "5.", "1e"]
    assert _eval(spark, texts, parse_value) == [None] * len(texts)
    assert not any(_eval(spark, texts, value_is_valid))


def test_parse_period(spark):
    texts = ["2021-04", " 2021-04 ", "2021-13", "2021/04", "21-04", "2021-00", "", None, "2021-4"]
    got = _eval(spark, texts, parse_period)
    assert [str(d) if d else None for d in got] == ["2021-04-01", "2021-04-01"] + [None] * 7
    assert _eval(spark, texts, period_is_valid) == [True, True] + [False] * 7


def test_bad_field(spark):
    df = spark.createDataFrame(
        [("2021-01", "1"), ("2021-13", "1"), ("2021-01", "NA"), ("bad", "NA"), ("2021-01", None)],
        "period string, value string",
    )
    got = [r[0] for r in df.select(bad_field("period", "value")).collect()]
    assert got == [None, "period", "value", "both", None]


def test_round_half_even_cases(spark):
    got = _eval(spark, [0.125, 0.545, 1.015, 2.665, -0.001, 2.675, None], lambda c: round_half_even(c, 2), "x double")
    # 2.665 is stored as 2.66500000000000003..., just above the half, so it rounds up.
    assert got[:6] == [0.12, 0.55, 1.01, 2.67, 0.0, 2.67]
    assert math.copysign(1.0, got[4]) == 1.0
    assert got[6] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200), st.integers(1, 3))
def test_round_half_even_matches_python(spark, values, decimals):
    got = _eval(spark, values, lambda c: round_half_even(c, decimals), "x double")
    assert got == [round(v, decimals) + 0.0 for v in values]


def test_round_half_even_on_decimal_ties(spark):
    rng = random.Random(7)
    values = [rng.randint(-10**6, 10**6) / 1000 + 0.0005 for _ in range(3000)]
    values += [rng.randint(-10**5, 10**5) / 1000 for _ in range(3000)]
    got = _eval(spark, values, lambda c: round_half_even(c, 2), "x double")
    assert got == [round(v, 2) + 0.0 for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1e5, max_value=1e5, allow_nan=False)), max_size=100))
def test_fixed_text_matches_python_formatting(spark, values):
    got = _eval(spark, values, lambda c: fixed_text(c, 2), "x double")
    assert got == ["" if v is None else f"{v:.2f}" for v in values]


def test_percent_and_flag_text(spark):
    assert _eval(spark, [12.25, None, 0.0, 57.46], percent_text, "x double") == ["12.2%", "", "0.0%", "57.5%"]
    assert _eval(spark, [True, False, None], flag_text, "x boolean") == ["True", "", ""]


def _corr(spark, xs, ys):
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    return df.agg(pearson("y", "x")).first()[0]


def test_pearson_skips_incomplete_pairs(spark):
    got = _corr(spark, [1.0, 2.0, 4.0, None, 7.0], [1.0, 3.0, 4.0, 9.0, None])
    assert round(got, 3) == 0.929


def test_pearson_degenerate_inputs_give_null(spark):
    assert _corr(spark, [3.0, 3.0, 3.0], [1.0, 2.0, 5.0]) is None
    assert _corr(spark, [1.0], [2.0]) is None
    assert _corr(spark, [None, 1.0], [2.0, None]) is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pearson_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    xs = rng.normal(size=60)
    ys = 0.4 * xs + rng.normal(size=60)
    xs_l = [None if rng.random() < 0.1 else float(v) for v in xs]
    ys_l = [None if rng.random() < 0.1 else float(v) for v in ys]
    pairs = [(x, y) for x, y in zip(xs_l, ys_l) if x is not None and y is not None]
    expected = np.corrcoef([p[0] for p in pairs], [p[1] for p in pairs])[0, 1]
    got = _corr(spark, xs_l, ys_l)
    assert math.isclose(got, expected, rel_tol=1e-9)
    scaled = _corr(spark, [None if x is None else 3.5 * x for x in xs_l], ys_l)
    assert math.isclose(scaled, got, rel_tol=1e-9)
    assert math.isclose(_corr(spark, ys_l, xs_l), got, rel_tol=1e-9)


def test_constant_series_spread_over_tasks_have_no_correlation(spark):
    constants = [0.1 * k + 0.07 for k in range(300)]
    rows = spark.range(300 * 40, numPartitions=16).selectExpr("id % 300 AS series", "sin(id) AS price")
    levels = spark.createDataFrame(list(enumerate(constants)), "series long, level double")
    found = rows.join(levels.hint("merge"), "series").repartition(16).groupBy("series").agg(pearson("level", "price").alias("corr"))
    assert found.where("corr IS NOT NULL").count() == 0
