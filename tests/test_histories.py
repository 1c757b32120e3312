"""Studies of whole series against brute force, plain loops and planted courses."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from monthlens.operators import benchmarks, regimes, seasons


def month(i: int) -> dt.date:
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def monthly(spark, series: dict[str, np.ndarray]):
    """Series as rows; not a number stands for a missing month."""
    rows = [(name, month(i), float(v)) for name, values in series.items() for i, v in enumerate(values) if not np.isnan(v)]
    return spark.createDataFrame(rows, "series_id string, period date, value double").repartition(4)


def best_division(values, shortest):
    """The least cost over every division into runs of at least ``shortest`` places."""
    n, penalty = len(values), 3 * regimes.noise_of(values) * np.log(len(values))

    def distance(a, b):
        x = np.arange(a, b)
        return ((values[a:b] - np.polyval(np.polyfit(x, values[a:b], 1), x)) ** 2).sum()

    costs = {}
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                costs[tuple(ends[:-1])] = sum(distance(a, b) for a, b in zip(ends, ends[1:])) + k * penalty
    return min(costs.values()), costs


@pytest.mark.parametrize("seed", range(12))
def test_division_costs_as_little_as_any(seed):
    draw = np.random.default_rng(seed)
    values = np.cumsum(draw.normal(size=26)) + 20 * (np.arange(26) > draw.integers(5, 20)) + 1e5 * (seed % 2)
    least, costs = best_division(values, 4)
    assert costs[tuple(regimes.boundaries(values, 4))] == pytest.approx(least, rel=1e-6)
    assert regimes.boundaries(1e-3 * values, 4) == regimes.boundaries(values, 4)


def test_planted_jumps_and_new_trends_are_found(spark):
    draw = np.random.default_rng(1)
    places = np.arange(120.0)
    jump = 100 + 40 * (places >= 50) + draw.normal(size=120)
    bend = np.where(places < 70, places, 70 - 2 * (places - 70)) + 200 + draw.normal(scale=0.3, size=120)
    jump[[10, 11, 60]] = np.nan
    series = {"jump": jump, "bend": bend, "flat": np.full(60, 7.1), "line": 0.1 * np.arange(60), "short": places[:23] ** 2, "one": places[:1]}
    found = {}
    for r in sorted(regimes.regimes(monthly(spark, series)).collect(), key=lambda r: r.start_period):
        found.setdefault(r.series_id, []).append(r)
    assert [r.start_period for r in found["jump"]] == [month(0), month(50)]
    assert [r.months for r in found["jump"]] == [48, 69] and found["jump"][0].end_period == month(49)
    assert found["jump"][1].start_level == pytest.approx(140, abs=1)
    assert len(found["bend"]) == 2 and abs((found["bend"][1].start_period - month(70)).days) < 100
    assert {k: len(found[k]) for k in ("flat", "line", "short", "one")} == {"flat": 1, "line": 1, "short": 1, "one": 1}
    assert found["one"][0].start_level == found["one"][0].end_level == 0.0


def plain_smooth(y, span, weights, at):
    """One local straight-line fit at place ``at`` (from 1), written out."""
    n = len(y)
    left = min(max(at - (span - 1) // 2, 1), n - min(span, n) + 1)
    near = range(left, left + min(span, n))
    reach = max(at - near[0], near[-1] - at) + max(span - n, 0) // 2
    w = {}
    for j in near:
        away = abs(j - at)
        w[j] = (0 if away > 0.999 * reach else 1 if away <= 0.001 * reach else (1 - (away / reach) ** 3) ** 3) * weights[j - 1]
    total = sum(w.values())
    middle = sum(w[j] * j for j in near) / total
    spread = sum(w[j] * (j - middle) ** 2 for j in near) / total
    value = 0.0
    for j in near:
        tilt = 1 + (at - middle) * (j - middle) / spread if spread**0.5 > 0.001 * (n - 1) else 1
        value += w[j] / total * tilt * y[j - 1]
    return value


def plain_decomposition(y):
    n = len(y)
    trend, season, weights = [0.0] * n, [0.0] * n, [1.0] * n
    for _ in range(16):
        for _ in range(2):
            cycle = [0.0] * (n + 24)
            for m in range(12):
                sub, w = [y[i] - trend[i] for i in range(m, n, 12)], weights[m::12]
                for at in range(len(sub) + 2):
                    cycle[m + 12 * at] = plain_smooth(sub, 13, w, at)
            for size in (12, 12, 3):
                cycle, whole = [sum(cycle[i : i + size]) / size for i in range(len(cycle) - size + 1)], cycle if size == 12 and len(cycle) == n + 24 else whole
            season = [whole[i + 12] - plain_smooth(cycle, 13, [1.0] * n, i + 1) for i in range(n)]
            rest = [a - b for a, b in zip(y, season)]
            trend = [plain_smooth(rest, 21, weights, i + 1) for i in range(n)]
        away = [abs(a - b - c) for a, b, c in zip(y, trend, season)]
        limit = 6 * float(np.median(away))
        if limit <= 1e-12 * max(map(abs, y)):
            weights = [1.0] * n
            continue
        weights = [1.0 if r <= 0.001 * limit else (1 - (r / limit) ** 2) ** 2 if r <= 0.999 * limit else 0.0 for r in away]
    return trend, season


@pytest.mark.parametrize("n", [24, 31, 100])
def test_seasons_equal_the_method_written_out(n):
    draw = np.random.default_rng(n)
    y = np.cumsum(draw.normal(size=n)) + 5 * np.sin(np.arange(n) * np.pi / 6) + draw.normal(size=n)
    trend, season = seasons.decompose(y[None, :])
    expected = plain_decomposition(y.tolist())
    assert np.allclose(trend[0], expected[0], atol=1e-8) and np.allclose(season[0], expected[1], atol=1e-8)


def test_planted_season_is_recovered_despite_a_wild_month(spark):
    places = np.arange(180)
    season = np.array([5, 3, 0, -2, -4, -5, -4, -1, 0, 2, 3, 3.0])[places % 12]
    calm = 50 + 0.2 * places + season + np.random.default_rng(2).normal(scale=0.05, size=180)
    wild = calm.copy()
    wild[90] += 500
    wild[[30, 31, 100]] = np.nan
    rows = seasons.seasonally_adjusted(monthly(spark, {"calm": calm, "wild": wild, "young": calm[:23]})).collect()
    assert len(rows) == 180 + 177
    found = {(r.series_id, r.period): r for r in rows}
    for (name, period), r in found.items():
        place = (period.year - 2000) * 12 + period.month - 1
        assert r.trend + r.season + r.remainder == pytest.approx(r.value)
        assert r.adjusted == pytest.approx(r.value - r.season)
        assert r.season == pytest.approx(season[place], abs=0.5)
        assert place == 90 or r.trend == pytest.approx(50 + 0.2 * place, abs=0.5)


def test_level_and_trend_equal_a_plain_search():
    draw = np.random.default_rng(3)
    known = [np.cumsum(draw.normal(size=n)) + 10 for n in (40, 3, 1, 25, 40)]
    known[0][[5, 6, 39]] = np.nan
    level, trend = benchmarks.level_and_trend(known)
    for i, values in enumerate(known):
        tried = []
        for a, b in itertools.product(range(1, 11), range(11)):
            at, slope, squares = values[0], 0.0, 0.0
            for v in values[1:]:
                error = 0.0 if np.isnan(v) else v - at - slope
                at, slope, squares = at + slope + a / 10 * error, slope + a * b / 100 * error, squares + error**2
            tried.append((round(squares, 9), a, b, at, slope))
        assert (level[i], trend[i]) == pytest.approx(min(tried)[3:])


def test_benchmark_forecasts_a_straight_line_exactly(spark):
    rows = []
    for release in range(24, 30):
        for i in range(release + 6):
            rows.append((f"{month(release):%Y-%m}", "S", month(i), 10.0 + 2 * i + (3 if i >= release else 0)))
    rows.append(("2001-01", "new", month(14), 1.0))  # no history
    found = benchmarks.forecast_benchmark(spark.createDataFrame(rows, "release string, series_id string, period date, value double")).collect()
    assert {r.horizon: (r.forecasts, r.published_error) for r in found} == {h: (5 - h, 3.0) for h in range(5)}
    assert all(r.benchmark_error < 0.5 for r in found) and {r.series_id for r in found} == {"S"}
