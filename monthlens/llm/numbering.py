"""Gapless row numbers within groups of any size, and column names that are free."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def number_rows(df: DataFrame, group: str, by: list[Column | str], out: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... without gaps within each value of ``group``.

    A group that holds most of the table never meets in one task: rows are
    numbered within ``buckets`` parts of a group, dealt by a hash of ``by``, and
    each part starts where the parts before it end. The part sizes, at most
    ``buckets`` rows per group, are all that is gathered. ``by`` should tell
    rows apart; rows equal in it are alike and may swap numbers.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(buckets)))
    sizes = parted.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*by))
    return (
        parted.withColumn("_row", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(out, F.col("_start") + F.col("_row") - 1)
        .drop("_part", "_row", "_group", "_of", "_start")
    )
