"""Regimes of a series: stretches of months that each follow a straight line of their own.

The division minimises the squared distances from the lines plus a penalty for
every boundary, which grows with the noise between neighbouring months. The best
division up to a month extends a best division up to an earlier one, so all of them
are found in one sweep (optimal partitioning), without trying combinations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthlens.operators.histories import histories, month_start, study

SHORTEST = 12


def noise_of(values: np.ndarray) -> float:
    """Variance of the noise around a smooth course, from the bends of three successive values."""
    bends = values[:-2] - 2 * values[1:-1] + values[2:]
    noise = float(np.mean(bends**2) / 6) if len(bends) else 0.0
    return noise if noise > 1e-24 * float(np.max(values**2)) else 0.0  # less is left over from decimals


def boundaries(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Places (from 0) at which the regimes of the best division start."""
    n, noise = len(values), noise_of(values) if len(values) else 0.0
    if n < 2 * shortest or not noise:
        return [0]
    # sums of long doubles, so that the differences between them stay exact enough
    y = ((values - values.mean()) / np.abs(values).max()).astype(np.longdouble)
    x = np.arange(n, dtype=np.longdouble) - n / 2
    sums = [np.r_[0, np.cumsum(column)] for column in (y, x * y, y * y)]
    penalty = 3 * noise / float(np.abs(values).max()) ** 2 * np.log(n)
    best = np.full(n + 1, np.inf)
    best[0], start = -penalty, np.zeros(n + 1, int)
    # a regime starts at the first month or leaves room for another before it
    starts = np.r_[0, np.arange(shortest, n)]
    before = [column[starts] for column in sums]
    length = np.arange(n + 1, dtype=np.longdouble)
    per_month = 1 / np.maximum(length, 1)
    per_spread = 12 / np.maximum(length * (length**2 - 1), 1)  # of the months of a regime around their middle
    for end in range(shortest, n + 1):
        own = starts[: max(1, end - 2 * shortest + 2)]
        sy, sxy, syy = (column[end] - b[: len(own)] for column, b in zip(sums, before))
        across = sxy - sy * ((own + (end - 1 - n)) / 2)
        distance = np.maximum(syy - sy * sy * per_month[end - own] - across * across * per_spread[end - own], 0).astype(float)
        costs = best[own] + distance + penalty
        at = int(costs.argmin())
        best[end], start[end] = costs[at], own[at]
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def regimes_of(months: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    starts = boundaries(values)
    rows = []
    for start, end in zip(starts, [*starts[1:], len(values)]):
        x = np.arange(end - start) - (end - start - 1) / 2
        y = values[start:end]
        slope = x @ y / (x @ x) if end - start > 1 else 0.0
        rows.append((months[start], months[end - 1], end - start, y.mean() + slope * x[0], y.mean() + slope * x[-1]))
    first, last, n, low, high = zip(*rows)
    return [np.array(first, np.int32), np.array(last, np.int32), np.array(n, np.int32), np.array(low), np.array(high)]


def regimes(values: DataFrame) -> DataFrame:
    """Regimes of every series in ``series_id, period, value``; months without a value take no place."""
    found = study(histories(values, "series_id"), regimes_of, "first int, last int, months int, start_level double, end_level double")
    return found.select(
        "series_id", month_start(F.col("first")).alias("start_period"), month_start(F.col("last")).alias("end_period"),
        "months", "start_level", "end_level",
    )
