"""Table-shaping steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from monthlens.operators import frames


def test_shaping_steps(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 12, 1), "A", 1.0, 2), (dt.date(2020, 1, 1), "B", None, 3)],
        "period date, series_id string, value double, n int",
    )
    with_year = frames.insert_column_after(df, "period", "year", F.year("period"))
    assert with_year.columns == ["period", "year", "series_id", "value", "n"]
    assert frames.float_columns(with_year) == ["value"]
    assert frames.filter_start_year(df, 2020).count() == 1
    assert frames.filter_start_year(df, None).count() == 2
