"""Profiles from stored summaries against exact figures, and runs that read only what is new."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from monthlens.operators import profiles
from monthlens.plans import jobs
from monthlens.session import job_dir
from monthlens.sources import feeds, tables


def _check(found, rows):
    """Every profile within the stated errors of the exact figures of its release and all earlier ones."""
    rows = rows.assign(unit=rows.unit.fillna(""))
    assert {(r.unit, r.release) for r in found} == set(zip(rows.unit, rows.release))
    for r in found:
        known = rows[(rows.unit == r.unit) & (rows.release <= r.release)]
        assert r.value_count == len(known)
        assert abs(r.series_count / known.series_id.nunique() - 1) <= 0.05
        assert abs(r.month_count / len(known[["series_id", "period"]].drop_duplicates()) - 1) <= 0.05
        values = known.value.to_numpy()
        for share, v in ((0.05, r.value_p05), (0.5, r.value_p50), (0.95, r.value_p95)):
            assert np.mean(values < v) <= share + 0.02 and np.mean(values <= v) >= share - 0.02


def test_profiles_of_both_feeds_and_reruns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    typed = feeds.typed_rows(tables.observations(spark, folder)).unionByName(feeds.typed_rows(tables.price_records(spark, folder)))
    rows = typed.where("value IS NOT NULL").toPandas()
    _check(jobs.feed_profiles(spark, folder).collect(), rows)
    stored = lambda: [spark.read.parquet(f"{job_dir(spark, folder, 'feed_profiles')}/{name}").count() for name in ("observations", "prices")]
    sizes = stored()
    _check(jobs.feed_profiles(spark, folder).collect(), rows)
    assert stored() == sizes and min(sizes) > 0


def test_summaries_merge_in_any_order(spark, data_root):
    typed = feeds.typed_rows(tables.observations(spark, os.path.join(data_root, "sf0.001")))
    parts = [profiles.summaries(typed.where(F.pmod(F.xxhash64("series_id", "period"), F.lit(3)) == i)) for i in (2, 0, 1)]
    _check(profiles.profiles(parts[0].unionByName(parts[1]).unionByName(parts[2])).collect(), typed.where("value IS NOT NULL").toPandas())
