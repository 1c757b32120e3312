"""Published forecasts against a plain trend forecast from the same release's history.

The plain forecast smooths level and trend exponentially. Its two rates are those
of a grid that would have forecast the history best, one month ahead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthlens.operators.histories import histories, month_number, read_histories
from monthlens.operators.revisions import forecast_errors, release_month

LEVEL_RATES = np.arange(1, 11) / 10
TREND_RATES = np.arange(0, 11) / 10
#: Histories that are smoothed together.
TOGETHER = 512


def level_and_trend(known: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Level and trend after the last month of each history; a missing month is not a number.

    Of equally good rates the smallest for the level, then for the trend, win.
    """
    order = sorted(range(len(known)), key=lambda i: -len(known[i]))
    longest = len(known[order[0]])
    a = np.repeat(LEVEL_RATES, len(TREND_RATES))
    ab = a * np.tile(TREND_RATES, len(LEVEL_RATES))
    level, trend, squares = (np.zeros((len(known), len(a))) for _ in range(3))
    values = np.full((longest, len(known)), np.nan)
    for row, i in enumerate(order):
        values[longest - len(known[i]) :, row] = known[i]
    begin = np.array([longest - len(known[i]) for i in order])  # rising: all end together
    for month in range(longest):
        running, present = np.searchsorted(begin, month), np.searchsorted(begin, month, "right")
        estimate = level[:running] + trend[:running]
        error = np.nan_to_num(values[month, :running, None] - estimate)
        level[:running] = estimate + a * error
        trend[:running] += ab * error
        squares[:running] += error**2
        level[running:present] = values[month, running:present, None]
    least = squares.min(axis=1, keepdims=True)
    best = (squares <= least * (1 + 1e-12)).argmax(axis=1)
    back = np.argsort(order)
    rows = np.arange(len(known))
    return level[rows, best][back], trend[rows, best][back]


def trend_forecasts(monthly: DataFrame) -> DataFrame:
    """``series_id, release, level, trend`` at the end of each release's history; none without history."""
    past = monthly.where(F.col("period") < release_month()).withColumn("until", month_number(release_month()))
    names = ["series_id", "release", "level", "trend"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, TOGETHER) for at in range(0, len(batch), TOGETHER)):
                known = []
                for until, (months, values) in zip(part.column(2).to_pylist(), read_histories(part.column(3))):
                    row = np.full(until - months[0], np.nan)
                    row[months - months[0]] = values
                    known.append(row)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, level_and_trend(known))], names=names)

    return histories(past, "series_id", "release", "until").mapInArrow(run, "series_id string, release string, level double, trend double")


def forecast_benchmark(monthly: DataFrame) -> DataFrame:
    """Per series and horizon: forecasts with an outcome and both mean absolute errors."""
    scored = forecast_errors(monthly).join(trend_forecasts(monthly), ["series_id", "release"])
    plain = F.col("level") + (F.col("horizon") + 1) * F.col("trend")
    return scored.groupBy("series_id", "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs("error")).alias("published_error"),
        F.avg(F.abs(plain - F.col("actual"))).alias("benchmark_error"),
    )
