"""Flags, z-scores and screens on published growth rates of three crude oil series."""

from __future__ import annotations

import pytest

from monthlens.operators import outliers, yearly

#: Yearly growth in percent: national production from 1991, two regions from 2009, all to 2027.
GROWTH = {
    "US": (1991, [
        0.85, -3.32, -4.53, -2.71, -1.51, -1.47, -0.2, -3.09, -5.93, -1.02, -0.35, -0.98, -1.64, -3.7, -4.71, -1.91, -0.23, -1.48,
        7.15, 2.41, 3.41, 14.99, 14.88, 17.13, 7.48, -6.17, 5.74, 16.98, 12.44, -7.87, -0.36, 6.2, 7.83, 2.26, 2.64, 1.56, 2.59,
    ]),
    "EF": (2009, [
        -9.52, 67.47, 217.37, 138.23, 66.24, 38.98, 9.17, -21.11, -4.89, 10.31, 4.61, -14.94, -8.26, 1.61, 4.89, 0.36, 0.87, -1.11, 4.36,
    ]),
    "PB": (2009, [
        -2.48, 4.76, 10.16, 16.96, 14.3, 20.77, 15.55, 7.28, 22.25, 39.74, 25.13, 2.2, 5.9, 13.88, 9.9, 6.42, 4.59, 2.65, 3.75,
    ]),
}


def scored(spark, first_year: int):
    rows = [(1, "r", s, start + i, g) for s, (start, values) in GROWTH.items() for i, g in enumerate(values) if start + i >= first_year]
    return yearly.score_growth(spark.createDataFrame(rows, "area_id long, release string, series_id string, year int, growth_pct double"))


def years(df) -> list[int]:
    return sorted(r["year"] for r in df.collect())


def test_whole_history(spark):
    scores = scored(spark, 1991)
    flagged = {s: years(scores.where(f"series_id = '{s}' and threshold")) for s in GROWTH}
    assert flagged == {
        "EF": [2010, 2011, 2012, 2013], "PB": [2014, 2017, 2018, 2019], "US": [2012, 2013, 2014, 2015, 2018, 2019, 2020, 2023],
    }
    far = {(r["series_id"], r["year"]): r["zscore"] for r in scores.where("abs(zscore) > 2").collect()}
    assert far == pytest.approx(
        {("EF", 2011): 3.27, ("PB", 2018): 2.84, ("US", 2012): 2.12, ("US", 2013): 2.10, ("US", 2014): 2.57, ("US", 2018): 2.53}, abs=0.01
    )
    both = [*range(2010, 2016), *range(2017, 2021), 2023]
    assert years(outliers.screen_threshold(scores)) == years(outliers.screen_loose(scores)) == both
    assert years(outliers.screen_strict(scores)) == [2011, 2012, 2013, 2014, 2018]


def test_years_that_all_series_share(spark):
    assert years(outliers.screen_strict(scored(spark, 2009))) == [2011, 2018]
