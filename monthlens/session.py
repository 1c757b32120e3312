"""Where jobs keep their written tables.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster), in a subfolder keyed by the input
folder, so reruns over the same input find and replace their own output.
Only on a local master, where every task runs on this machine, may the
library pick a temporary folder itself when the setting is missing.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def configured_dir(spark: SparkSession) -> str | None:
    """The folder that ``spark.checkpoint.dir`` names, as it was set.

    Spark adds a random name to it for its own checkpoints, in every session
    anew; stored tables and stream progress must be found again, so they lie
    beside those folders. A folder set with ``setCheckpointDir`` alone is only
    known with that name.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    When none is configured on a local master, a fresh temporary folder is made
    once per session; on a cluster a missing setting is an error, because a
    folder local to the driver would not be visible to the executors.
    """
    found = configured_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables there")
    application = spark.sparkContext.applicationId
    if application not in _LOCAL_ROOT:
        _LOCAL_ROOT[application] = tempfile.mkdtemp(prefix="monthlens-")
    return _LOCAL_ROOT[application]


def input_key(data_dir: str) -> str:
    """A short stable name for an input folder, used to separate job outputs."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of one job over one input folder."""
    return f"{work_root(spark)}/monthlens/{input_key(data_dir)}/{job}"


def materialize(spark: SparkSession, df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the written table instead
    of recomputing it from the raw feed) and lets every later branch scan the
    compact result. Unlike ``Dataset.checkpoint``, which runs the plan once to
    count and again to save when the data is not cached, it computes the plan
    a single time, and the planner sees the real file sizes. Each call writes a
    fresh folder, so concurrent jobs never share one.
    """
    root = work_root(spark)
    path = f"{root}/monthlens-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
