"""Stored tables: idempotent upserts, release order and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F
from monthlens.sources import feeds

FEED_SCHEMA = (
    "extract_id bigint, release string, period string, series_id string, series_description string, "
    "value string, unit string, loaded_at timestamp_ntz"
)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(1, rel, per, s, "d", v, "u", dt.datetime(2025, 1, 1, 0, minute)) for rel, per, s, v, minute in rows],
        FEED_SCHEMA,
    )


def _rows(df):
    return sorted((r["series_id"], str(r["period"]), r["release"], r["value"]) for r in df.collect())


FEED = [
    ("2025-02", "2024-01", "S", "2", 1),
    ("2025-02", "2024-01", "S", " 4 ", 2),
    ("2025-01", "2024-01", "S", "9", 3),
    ("2025-01", "2024-02", "S", "1", 4),
    ("2025-02", "2024-02", "S", None, 5),
    ("2025-03", "2024-03", "S", "NA", 6),
    ("2025-01", "2024-03", "S", "5", 7),
]
EXPECTED = [("S", "2024-01-01", "2025-02", 3.0), ("S", "2024-02-01", "2025-02", None), ("S", "2024-03-01", "2025-01", 5.0)]


def _split_table(spark, source, target, parts):
    df = spark.read.parquet(source).withColumn("_slice", F.pmod(F.xxhash64("series_id", "period", "release"), F.lit(parts)))
    for i in range(parts):
        df.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(target, f"slice={i}"))


def test_materialised_statistics_follow_the_input_files(spark, data_root, tmp_path):
    import shutil

    from monthlens.plans.pipeline import EditionPipeline

    folder = tmp_path / "feed"
    folder.mkdir()
    for t in ("observations", "series_catalog", "areas"):
        shutil.copy(os.path.join(data_root, "sf0.001", f"{t}.parquet"), folder / f"{t}.parquet")
    first = EditionPipeline(spark, str(folder)).stats
    assert first.count() > 0
    # Rewrite the feed with half of its rows: the statistics must be recomputed.
    rows = spark.read.parquet(str(folder / "observations.parquet"))
    half = rows.where(F.col("release") < "2026-01")
    half.coalesce(1).write.parquet(str(tmp_path / "half"))
    expected = feeds.typed_rows(spark.read.parquet(str(tmp_path / "half"))).count()
    (folder / "observations.parquet").unlink()
    shutil.copytree(tmp_path / "half", folder / "observations.parquet")
    changed = EditionPipeline(spark, str(folder)).stats
    assert changed.agg(F.sum("row_count")).first()[0] == expected


SESSION = """
import sys
from pyspark.sql import SparkSession
from monthlens.plans import jobs
from monthlens.session import job_dir
folder, data = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.checkpoint.dir", folder).config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").getOrCreate())
rows = jobs.merge_release_updates(spark, data).count()
print("FOUND", rows, spark.read.parquet(job_dir(spark, data, "merge_release_updates") + "/releases").count())
"""


def test_a_new_session_finds_the_stored_table(data_root, tmp_path):
    found = []
    for _ in range(2):
        run = subprocess.run(
            [sys.executable, "-c", SESSION, str(tmp_path / "shared"), os.path.join(data_root, "sf0.001")],
            capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": os.getcwd()},
        )
        found.append(run.stdout.split("FOUND")[1].split())
    assert found[0] == found[1]  # the second session adds nothing to the table
