"""Writers: CSV reports and tables that grow by what is new.

CSV reports are written with a header, an empty cell for each null and
``True``/``False`` for flags, and are read back with a declared schema.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.BooleanType):
            cols.append(
                F.when(F.col(field.name), F.lit("True"))
                .when(~F.col(field.name), F.lit("False"))
                .alias(field.name)
            )
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as a CSV folder with a header; nulls empty, flags True/False."""
    _csv_ready(df).write.mode(mode).option("header", True).option("nullValue", "").option(
        "emptyValue", '""'
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report written by :func:`write_csv` back with its schema."""
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType)
            for f in schema.fields
        ]
    )
    df = spark.read.schema(as_text).option("header", True).option("mode", "FAILFAST").csv(path)
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(
                F.when(F.col(f.name) == "True", F.lit(True))
                .when(F.col(f.name) == "False", F.lit(False))
                .alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def new_folder(path: str) -> str:
    """A fresh folder under ``path`` for one run's output; names sort by time.

    Nothing is overwritten, so results that earlier runs returned stay readable.
    """
    return f"{path.rstrip('/')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def append_missing(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` lacks; return the whole table.

    A rerun appends nothing, and one after a failure only what was not written yet.
    """
    rows.limit(0).write.mode("ignore").parquet(path)  # makes the table if there is none
    read = rows.sparkSession.read.schema(rows.schema)
    stored = read.parquet(path).select(*(F.col(key).alias(f"_{key}") for key in keys))
    same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys))
    rows.join(stored, same, "left_anti").write.mode("append").parquet(path)
    return read.parquet(path)
