"""Every job against its DuckDB statement over the same raw tables."""

from __future__ import annotations

import os

import pytest

from monthlens.cli import JOBS
from monthlens.plans.oracle import oracle_queries
from oracle_compare import compare, duck_connection

SQL = oracle_queries()

# Monthly sums are rounded before correlating; a sum over many repeated rows
# that is an exact decimal tie rounds either way depending on summation
# order, which moves the coefficient in the fourth decimal.
ROUNDED = {"exploration_price_correlation": 4}

SMALL_SET = ["yearly_metrics", "lag_correlation_summary", "outlier_report", "merge_release_updates", "end_to_end_report"]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


#: Jobs that search, resample or estimate, which SQL can't state; other tests compare them with plain computations.
WITHOUT_SQL = {"feed_profiles", "production_regimes", "seasonally_adjusted_series", "forecast_benchmark", "price_correlation_confidence"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    problems = compare(JOBS[name](spark, odd_dir), odd_duck, SQL[name], rounded_decimals=ROUNDED.get(name))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", SMALL_SET)
def test_job_matches_sql_at_smallest_scale(spark, data_root, name):
    d = os.path.join(data_root, "sf0.001")
    problems = compare(JOBS[name](spark, d), duck_connection(d), SQL[name], rounded_decimals=ROUNDED.get(name))
    assert not problems, "\n".join(problems)
