"""Seasonal adjustment of monthly series by repeated local regression (STL).

Cleveland and others (1990) split a series into trend, season and remainder by
smoothing in turns: each calendar month over the years, then the rest over time.
Months far from the fit lose their weight in the next round, so one wild month
hardly moves the others. Series of equal length are smoothed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthlens.operators.histories import histories, month_start, read_histories

YEAR = 12
SEASON_SPAN, TREND_SPAN, LOW_PASS_SPAN = 13, 21, 13
INNER, ROBUST = 2, 15
#: Series that are smoothed together at most.
TOGETHER = 128


@lru_cache(maxsize=4096)
def windows(n: int, span: int, beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours of each of n points (and ``beyond`` more on either side), their weights and the points."""
    points = np.arange(-beyond, n + beyond)
    size = min(span, n)
    first = np.clip(points - (span - 1) // 2, 0, n - size)
    near = first[:, None] + np.arange(size)
    away = np.abs(near - points[:, None])
    reach = np.maximum(points - first, first + size - 1 - points) + max(span - n, 0) // 2
    weights = np.where(away <= 0.001 * reach[:, None], 1.0, (1 - (away / np.maximum(reach, 1)[:, None]) ** 3) ** 3)
    return near, np.where(away <= 0.999 * reach[:, None], weights, 0.0), points


def weigh(n: int, span: int, robustness: np.ndarray | None = None, beyond: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What local straight-line fits take from the neighbours of every point, whatever the values.

    Neighbours, their shares, whether any has a weight, and the points themselves.
    """
    near, weights, points = windows(n, span, beyond)
    if robustness is not None:
        weights = weights * robustness[..., near]
    total = weights.sum(axis=-1, keepdims=True)
    weights = weights / np.where(total > 0, total, 1)
    middle = (weights * near).sum(axis=-1, keepdims=True)
    away = near - middle
    spread = (weights * away**2).sum(axis=-1, keepdims=True)
    sloped = np.sqrt(spread) > 0.001 * (n - 1)
    slope = np.where(sloped, (points[:, None] - middle) / np.where(sloped, spread, 1), 0)
    return near, weights * (slope * away + 1), total[..., 0] > 0, points


def smooth(y: np.ndarray, weighing: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Local straight-line fits at every point along the last axis, as :func:`weigh` weighs them."""
    near, shares, weighed, points = weighing
    n = y.shape[-1]
    fitted = np.einsum("...k,...k->...", shares, y[..., near])
    # a point whose neighbours have all lost their weight keeps its value; beyond the ends, the nearest fit goes on
    fitted = np.where(weighed, fitted, y[..., np.clip(points, 0, n - 1)])
    if len(points) > n:
        for end, next_to_it in ((0, 1), (-1, -2)):
            fitted[..., end] = np.where(weighed[..., end], fitted[..., end], fitted[..., next_to_it])
    return fitted


def moving_mean(y: np.ndarray, size: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(y, size, axis=-1).mean(axis=-1)


def decompose(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season along the last axis, which holds two years or more without gaps."""
    n = y.shape[-1]
    trend, robustness = np.zeros_like(y), None
    low_pass = weigh(n, LOW_PASS_SPAN)
    for turn in range(ROBUST + 1):
        cycles = []
        for count in {len(range(month, n, YEAR)) for month in range(YEAR)}:
            # calendar months with equally many years are smoothed together
            months = np.array([m for m in range(YEAR) if len(range(m, n, YEAR)) == count])
            at = months[:, None] + YEAR * np.arange(count)
            weighing = weigh(count, SEASON_SPAN, None if robustness is None else robustness[..., at], beyond=1)
            cycles.append((at, months[:, None] + YEAR * np.arange(count + 2), weighing))
        over_time = weigh(n, TREND_SPAN, robustness)
        for _ in range(INNER):
            rest = y - trend
            cycle = np.empty((*y.shape[:-1], n + 2 * YEAR))
            for at, extended, weighing in cycles:
                cycle[..., extended] = smooth(rest[..., at], weighing)
            low = moving_mean(moving_mean(moving_mean(cycle, YEAR), YEAR), 3)
            season = cycle[..., YEAR:-YEAR] - smooth(low, low_pass)
            trend = smooth(y - season, over_time)
        if turn < ROBUST:
            away = np.abs(y - trend - season)
            limit = 6 * np.median(away, axis=-1, keepdims=True)
            share = away / np.where(limit > 0, limit, 1)
            robustness = np.where(away <= 0.001 * limit, 1.0, np.where(away <= 0.999 * limit, (1 - share**2) ** 2, 0.0))
            # where the fit is exact, as with two years, what is left over is rounding
            robustness[(limit <= 1e-12 * np.abs(y).max(axis=-1, keepdims=True))[..., 0]] = 1.0
    return trend, season


def seasonally_adjusted(values: DataFrame) -> DataFrame:
    """Split every series in ``series_id, period, value`` into trend, season and remainder.

    Missing months inside a series are filled on a straight line for the split and
    left out of the result. Series that span less than two years give no rows.
    """
    names = ["series_id", "month", "value", "trend", "season"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list] = {}
            for series, (months, found) in zip(batch.column(0).to_pylist(), read_histories(batch.column(1))):
                length = int(months[-1] - months[0]) + 1
                if length >= 2 * YEAR:
                    by_length.setdefault(length, []).append((series, months, found))
            parts = ((length, group[at : at + TOGETHER]) for length, group in by_length.items() for at in range(0, len(group), TOGETHER))
            for length, group in parts:
                filled = np.array([np.interp(np.arange(length), months - months[0], found) for _, months, found in group])
                trend, season = decompose(filled)
                for i, (series, months, found) in enumerate(group):
                    own = months - months[0]
                    columns = [pa.array([series] * len(own), pa.string()), *map(pa.array, (months, found, trend[i, own], season[i, own]))]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    split = histories(values, "series_id").mapInArrow(run, "series_id string, month int, value double, trend double, season double")
    adjusted = F.col("value") - F.col("season")
    return split.select(
        "series_id", month_start(F.col("month")).alias("period"), "value", "trend", "season",
        (adjusted - F.col("trend")).alias("remainder"), adjusted.alias("adjusted"),
    )
